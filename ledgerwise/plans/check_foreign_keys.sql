-- References to rows that do not exist (null references pass).
SELECT DISTINCT * FROM (
  SELECT 'registered_as' AS table_name, concat_ws(',', customer_id, beneficiary_id) AS key, 'fk:customer_id' AS rule
    FROM registered_as WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'registered_as', concat_ws(',', customer_id, beneficiary_id), 'fk:beneficiary_id'
    FROM registered_as WHERE beneficiary_id IS NOT NULL AND beneficiary_id NOT IN (SELECT id FROM beneficiaries WHERE id IS NOT NULL)
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'fk:customer_id'
    FROM accounts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'fk:account_id'
    FROM cards WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'fk:account_id'
    FROM transactions WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'fk:type_id'
    FROM transactions WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM transaction_types WHERE id IS NOT NULL)
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'fk:payment_method_id'
    FROM transactions WHERE payment_method_id IS NOT NULL
      AND payment_method_id NOT IN (SELECT id FROM payment_methods WHERE id IS NOT NULL)
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'fk:parent_transfer_id'
    FROM transactions WHERE parent_transfer_id IS NOT NULL
      AND parent_transfer_id NOT IN (SELECT id FROM transactions WHERE id IS NOT NULL)
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'fk:card_id'
    FROM transactions WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM cards WHERE id IS NOT NULL)
  UNION ALL SELECT 'audit_logs', CAST(id AS VARCHAR), 'fk:transaction_id'
    FROM audit_logs WHERE transaction_id IS NOT NULL
      AND transaction_id NOT IN (SELECT id FROM transactions WHERE id IS NOT NULL)
  UNION ALL SELECT 'logs', concat_ws(',', customer_id, audit_log_id), 'fk:customer_id'
    FROM logs WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'logs', concat_ws(',', customer_id, audit_log_id), 'fk:audit_log_id'
    FROM logs WHERE audit_log_id IS NOT NULL AND audit_log_id NOT IN (SELECT id FROM audit_logs WHERE id IS NOT NULL)
)
