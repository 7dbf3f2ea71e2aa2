-- Rows per table, exact repeats included.
SELECT 'transaction_types' AS table_name, count(*) AS rows FROM transaction_types
UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'beneficiaries', count(*) FROM beneficiaries
UNION ALL SELECT 'registered_as', count(*) FROM registered_as
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'cards', count(*) FROM cards
UNION ALL SELECT 'transactions', count(*) FROM transactions
UNION ALL SELECT 'audit_logs', count(*) FROM audit_logs
UNION ALL SELECT 'logs', count(*) FROM logs
UNION ALL SELECT 'transfer_requests', count(*) FROM transfer_requests
UNION ALL SELECT 'account_status_changes', count(*) FROM account_status_changes
