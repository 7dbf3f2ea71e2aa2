-- Each customer's audit events through the customer-to-audit links.
SELECT DISTINCT l.customer_id, l.audit_log_id, a.time, a.operation, a.table_name, a.transaction_id
FROM logs l JOIN customers c ON c.id = l.customer_id JOIN audit_logs a ON a.id = l.audit_log_id
