-- Transfer debits that no completed credit leg points at.
WITH l AS (SELECT DISTINCT * FROM transactions)
SELECT d.id, d.account_id, d.date, d.amount, d.status
FROM l d
WHERE d.type_id = 1 AND upper(trim(d.direction)) = 'D'
  AND NOT EXISTS (
    SELECT 1 FROM l c
    WHERE c.parent_transfer_id = d.id AND upper(trim(c.direction)) = 'C' AND lower(trim(c.status)) = 'completed')
