-- Text longer than declared and ids outside the unsigned 32-bit range.
WITH t AS (
  SELECT 'transaction_types' AS table_name, CAST(id AS VARCHAR) AS key, 'label' AS col, length(label) > 50 AS bad FROM transaction_types
  UNION ALL SELECT 'transaction_types', CAST(id AS VARCHAR), 'id', id NOT BETWEEN 0 AND 4294967295 FROM transaction_types
  UNION ALL SELECT 'payment_methods', CAST(id AS VARCHAR), 'label', length(label) > 50 FROM payment_methods
  UNION ALL SELECT 'payment_methods', CAST(id AS VARCHAR), 'id', id NOT BETWEEN 0 AND 4294967295 FROM payment_methods
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'name', length(name) > 50 FROM customers
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'email', length(email) > 70 FROM customers
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'phone', length(phone) > 20 FROM customers
  UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'id', id NOT BETWEEN 0 AND 4294967295 FROM customers
  UNION ALL SELECT 'beneficiaries', CAST(id AS VARCHAR), 'name', length(name) > 50 FROM beneficiaries
  UNION ALL SELECT 'beneficiaries', CAST(id AS VARCHAR), 'iban', length(iban) > 35 FROM beneficiaries
  UNION ALL SELECT 'beneficiaries', CAST(id AS VARCHAR), 'id', id NOT BETWEEN 0 AND 4294967295 FROM beneficiaries
  UNION ALL SELECT 'registered_as', concat_ws(',', customer_id, beneficiary_id), 'customer_id', customer_id NOT BETWEEN 0 AND 4294967295 FROM registered_as
  UNION ALL SELECT 'registered_as', concat_ws(',', customer_id, beneficiary_id), 'beneficiary_id', beneficiary_id NOT BETWEEN 0 AND 4294967295 FROM registered_as
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'num_acc', length(num_acc) > 34 FROM accounts
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'type', length(type) > 50 FROM accounts
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'devise', length(devise) > 10 FROM accounts
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'statut', length(statut) > 50 FROM accounts
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'id', id NOT BETWEEN 0 AND 4294967295 FROM accounts
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'customer_id', customer_id NOT BETWEEN 0 AND 4294967295 FROM accounts
  UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'card_number', length(card_number) > 16 FROM cards
  UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'status', length(status) > 20 FROM cards
  UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'id', id NOT BETWEEN 0 AND 4294967295 FROM cards
  UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'account_id', account_id NOT BETWEEN 0 AND 4294967295 FROM cards
  UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'card_type_id', card_type_id NOT BETWEEN 0 AND 4294967295 FROM cards
  UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'card_network_id', card_network_id NOT BETWEEN 0 AND 4294967295 FROM cards
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'direction', length(direction) > 1 FROM transactions
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'status', length(status) > 20 FROM transactions
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'devise', length(devise) > 3 FROM transactions
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'id', id NOT BETWEEN 0 AND 4294967295 FROM transactions
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'parent_transfer_id', parent_transfer_id NOT BETWEEN 0 AND 4294967295 FROM transactions
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'account_id', account_id NOT BETWEEN 0 AND 4294967295 FROM transactions
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'type_id', type_id NOT BETWEEN 0 AND 4294967295 FROM transactions
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'payment_method_id', payment_method_id NOT BETWEEN 0 AND 4294967295 FROM transactions
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'card_id', card_id NOT BETWEEN 0 AND 4294967295 FROM transactions
  UNION ALL SELECT 'audit_logs', CAST(id AS VARCHAR), 'operation', length(operation) > 100 FROM audit_logs
  UNION ALL SELECT 'audit_logs', CAST(id AS VARCHAR), 'table_name', length(table_name) > 50 FROM audit_logs
  UNION ALL SELECT 'audit_logs', CAST(id AS VARCHAR), 'id', id NOT BETWEEN 0 AND 4294967295 FROM audit_logs
  UNION ALL SELECT 'audit_logs', CAST(id AS VARCHAR), 'transaction_id', transaction_id NOT BETWEEN 0 AND 4294967295 FROM audit_logs
  UNION ALL SELECT 'logs', concat_ws(',', customer_id, audit_log_id), 'customer_id', customer_id NOT BETWEEN 0 AND 4294967295 FROM logs
  UNION ALL SELECT 'logs', concat_ws(',', customer_id, audit_log_id), 'audit_log_id', audit_log_id NOT BETWEEN 0 AND 4294967295 FROM logs
)
SELECT DISTINCT table_name, key, 'type:' || col AS rule FROM t WHERE bad
