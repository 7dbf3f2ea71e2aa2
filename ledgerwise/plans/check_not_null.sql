-- Rows with a null in a required column (key as decimal text, composite keys joined by a comma).
SELECT DISTINCT * FROM (
  SELECT 'transaction_types' AS table_name, CAST(id AS VARCHAR) AS key, 'not_null:' || c AS rule
  FROM (SELECT id, CASE WHEN id IS NULL THEN 'id' END AS a, CASE WHEN label IS NULL THEN 'label' END AS b FROM transaction_types)
  UNPIVOT (c FOR x IN (a, b))
  UNION ALL
  SELECT 'payment_methods', CAST(id AS VARCHAR), 'not_null:' || c
  FROM (SELECT id, CASE WHEN id IS NULL THEN 'id' END AS a, CASE WHEN label IS NULL THEN 'label' END AS b FROM payment_methods)
  UNPIVOT (c FOR x IN (a, b))
  UNION ALL
  SELECT 'customers', CAST(id AS VARCHAR), 'not_null:' || c
  FROM (SELECT id, CASE WHEN id IS NULL THEN 'id' END AS a, CASE WHEN name IS NULL THEN 'name' END AS b,
               CASE WHEN email IS NULL THEN 'email' END AS d, CASE WHEN phone IS NULL THEN 'phone' END AS e,
               CASE WHEN created_at IS NULL THEN 'created_at' END AS f FROM customers)
  UNPIVOT (c FOR x IN (a, b, d, e, f))
  UNION ALL
  SELECT 'beneficiaries', CAST(id AS VARCHAR), 'not_null:' || c
  FROM (SELECT id, CASE WHEN id IS NULL THEN 'id' END AS a, CASE WHEN name IS NULL THEN 'name' END AS b,
               CASE WHEN iban IS NULL THEN 'iban' END AS d, CASE WHEN created_at IS NULL THEN 'created_at' END AS e
        FROM beneficiaries)
  UNPIVOT (c FOR x IN (a, b, d, e))
  UNION ALL
  SELECT 'registered_as', concat_ws(',', customer_id, beneficiary_id), 'not_null:' || c
  FROM (SELECT customer_id, beneficiary_id, CASE WHEN customer_id IS NULL THEN 'customer_id' END AS a,
               CASE WHEN beneficiary_id IS NULL THEN 'beneficiary_id' END AS b FROM registered_as)
  UNPIVOT (c FOR x IN (a, b))
  UNION ALL
  SELECT 'accounts', CAST(id AS VARCHAR), 'not_null:' || c
  FROM (SELECT id, CASE WHEN id IS NULL THEN 'id' END AS a, CASE WHEN num_acc IS NULL THEN 'num_acc' END AS b,
               CASE WHEN type IS NULL THEN 'type' END AS d, CASE WHEN amount IS NULL THEN 'amount' END AS e,
               CASE WHEN devise IS NULL THEN 'devise' END AS f, CASE WHEN statut IS NULL THEN 'statut' END AS g,
               CASE WHEN customer_id IS NULL THEN 'customer_id' END AS h FROM accounts)
  UNPIVOT (c FOR x IN (a, b, d, e, f, g, h))
  UNION ALL
  SELECT 'cards', CAST(id AS VARCHAR), 'not_null:' || c
  FROM (SELECT id, CASE WHEN id IS NULL THEN 'id' END AS a, CASE WHEN card_number IS NULL THEN 'card_number' END AS b,
               CASE WHEN status IS NULL THEN 'status' END AS d, CASE WHEN payment_limit IS NULL THEN 'payment_limit' END AS e,
               CASE WHEN withdrawal_limit IS NULL THEN 'withdrawal_limit' END AS f,
               CASE WHEN expiry_date IS NULL THEN 'expiry_date' END AS g, CASE WHEN account_id IS NULL THEN 'account_id' END AS h,
               CASE WHEN card_type_id IS NULL THEN 'card_type_id' END AS i,
               CASE WHEN card_network_id IS NULL THEN 'card_network_id' END AS j FROM cards)
  UNPIVOT (c FOR x IN (a, b, d, e, f, g, h, i, j))
  UNION ALL
  SELECT 'transactions', CAST(id AS VARCHAR), 'not_null:' || c
  FROM (SELECT id, CASE WHEN id IS NULL THEN 'id' END AS a, CASE WHEN amount IS NULL THEN 'amount' END AS b,
               CASE WHEN date IS NULL THEN 'date' END AS d, CASE WHEN direction IS NULL THEN 'direction' END AS e,
               CASE WHEN status IS NULL THEN 'status' END AS f, CASE WHEN devise IS NULL THEN 'devise' END AS g,
               CASE WHEN account_id IS NULL THEN 'account_id' END AS h, CASE WHEN type_id IS NULL THEN 'type_id' END AS i,
               CASE WHEN payment_method_id IS NULL THEN 'payment_method_id' END AS j FROM transactions)
  UNPIVOT (c FOR x IN (a, b, d, e, f, g, h, i, j))
  UNION ALL
  SELECT 'audit_logs', CAST(id AS VARCHAR), 'not_null:' || c
  FROM (SELECT id, CASE WHEN id IS NULL THEN 'id' END AS a, CASE WHEN time IS NULL THEN 'time' END AS b FROM audit_logs)
  UNPIVOT (c FOR x IN (a, b))
  UNION ALL
  SELECT 'logs', concat_ws(',', customer_id, audit_log_id), 'not_null:' || c
  FROM (SELECT customer_id, audit_log_id, CASE WHEN customer_id IS NULL THEN 'customer_id' END AS a,
               CASE WHEN audit_log_id IS NULL THEN 'audit_log_id' END AS b FROM logs)
  UNPIVOT (c FOR x IN (a, b))
)
