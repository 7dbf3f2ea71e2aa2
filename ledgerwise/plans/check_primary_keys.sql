-- Primary key values held by two or more rows.
SELECT 'transaction_types' AS table_name, CAST(id AS VARCHAR) AS key, 'primary_key' AS rule, count(*) AS nb_rows
  FROM transaction_types WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'payment_methods', CAST(id AS VARCHAR), 'primary_key', count(*) FROM payment_methods WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'customers', CAST(id AS VARCHAR), 'primary_key', count(*) FROM customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'beneficiaries', CAST(id AS VARCHAR), 'primary_key', count(*) FROM beneficiaries WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'registered_as', concat_ws(',', customer_id, beneficiary_id), 'primary_key', count(*) FROM registered_as
  WHERE customer_id IS NOT NULL AND beneficiary_id IS NOT NULL GROUP BY customer_id, beneficiary_id HAVING count(*) > 1
UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'primary_key', count(*) FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'primary_key', count(*) FROM cards WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'primary_key', count(*) FROM transactions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'audit_logs', CAST(id AS VARCHAR), 'primary_key', count(*) FROM audit_logs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'logs', concat_ws(',', customer_id, audit_log_id), 'primary_key', count(*) FROM logs
  WHERE customer_id IS NOT NULL AND audit_log_id IS NOT NULL GROUP BY customer_id, audit_log_id HAVING count(*) > 1
