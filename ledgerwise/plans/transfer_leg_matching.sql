-- Per transfer debit: its credit legs and whether any leg disagrees with it.
WITH l AS (SELECT DISTINCT * FROM transactions),
d AS (SELECT * FROM l WHERE type_id = 1 AND upper(trim(direction)) = 'D'),
c AS (SELECT * FROM l WHERE upper(trim(direction)) = 'C' AND parent_transfer_id IS NOT NULL)
SELECT d.id AS debit_id, d.account_id, d.amount, d.status AS debit_status,
  count(c.id) AS nb_legs,
  count(c.id) FILTER (WHERE lower(trim(c.status)) = 'completed') AS nb_completed_legs,
  coalesce(bool_or(c.id IS NOT NULL AND (d.amount IS NULL OR c.amount IS NULL OR d.amount <> c.amount)), false) AS amount_mismatch,
  coalesce(bool_or(c.id IS NOT NULL AND (d.devise IS NULL OR c.devise IS NULL OR upper(trim(d.devise)) <> upper(trim(c.devise)))), false) AS devise_mismatch,
  coalesce(bool_or(c.id IS NOT NULL AND coalesce(c.account_id = d.account_id, false)), false) AS same_account
FROM d LEFT JOIN c ON c.parent_transfer_id = d.id
GROUP BY d.id, d.account_id, d.amount, d.status
