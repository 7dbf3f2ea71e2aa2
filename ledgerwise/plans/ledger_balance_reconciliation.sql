-- Stored balance against the net of completed ledger rows, per account.
WITH l AS (
  SELECT DISTINCT * FROM transactions
  WHERE lower(trim(status)) = 'completed' AND upper(trim(direction)) IN ('C', 'D') AND amount > 0
),
n AS (
  SELECT account_id,
         sum(CASE WHEN upper(trim(direction)) = 'C' THEN amount ELSE -amount END) AS net
  FROM l GROUP BY account_id
)
SELECT a.id AS account_id, a.amount AS solde_stocke, coalesce(n.net, 0) AS net_completed,
       a.amount - coalesce(n.net, 0) AS ecart
FROM accounts a LEFT JOIN n ON n.account_id = a.id
