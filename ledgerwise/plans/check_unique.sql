-- Rows whose unique value equals another row's ignoring case, accents and trailing spaces.
WITH v AS (
  SELECT 'transaction_types' AS table_name, 'label' AS col, id, label AS val FROM transaction_types
  UNION ALL SELECT 'payment_methods', 'label', id, label FROM payment_methods
  UNION ALL SELECT 'customers', 'email', id, email FROM customers
  UNION ALL SELECT 'customers', 'phone', id, phone FROM customers
  UNION ALL SELECT 'beneficiaries', 'iban', id, iban FROM beneficiaries
  UNION ALL SELECT 'accounts', 'num_acc', id, num_acc FROM accounts
  UNION ALL SELECT 'cards', 'card_number', id, card_number FROM cards
),
k AS (
  SELECT DISTINCT table_name, col, id, strip_accents(lower(rtrim(nfc_normalize(val)))) AS kv
  FROM v WHERE val IS NOT NULL AND id IS NOT NULL
),
d AS (SELECT table_name, col, kv FROM k GROUP BY 1, 2, 3 HAVING count(DISTINCT id) > 1)
SELECT DISTINCT k.table_name, CAST(k.id AS VARCHAR) AS key, 'unique:' || k.col AS rule
FROM k JOIN d USING (table_name, col, kv)
