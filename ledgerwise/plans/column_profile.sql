-- Exact cardinality of each leading prefix of (status, account_id, amount, direction, type_id), nulls as values.
SELECT 1 AS seq, 'status' AS column_name, (SELECT count(*) FROM (SELECT DISTINCT status FROM transactions)) AS cardinality,
  CASE WHEN count(*) FILTER (WHERE status IS NULL) > 0 THEN 'YES' ELSE '' END AS nullable FROM transactions
UNION ALL SELECT 2, 'account_id', (SELECT count(*) FROM (SELECT DISTINCT status, account_id FROM transactions)),
  CASE WHEN count(*) FILTER (WHERE account_id IS NULL) > 0 THEN 'YES' ELSE '' END FROM transactions
UNION ALL SELECT 3, 'amount', (SELECT count(*) FROM (SELECT DISTINCT status, account_id, amount FROM transactions)),
  CASE WHEN count(*) FILTER (WHERE amount IS NULL) > 0 THEN 'YES' ELSE '' END FROM transactions
UNION ALL SELECT 4, 'direction', (SELECT count(*) FROM (SELECT DISTINCT status, account_id, amount, direction FROM transactions)),
  CASE WHEN count(*) FILTER (WHERE direction IS NULL) > 0 THEN 'YES' ELSE '' END FROM transactions
UNION ALL SELECT 5, 'type_id', (SELECT count(*) FROM (SELECT DISTINCT status, account_id, amount, direction, type_id FROM transactions)),
  CASE WHEN count(*) FILTER (WHERE type_id IS NULL) > 0 THEN 'YES' ELSE '' END FROM transactions
