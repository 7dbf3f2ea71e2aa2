-- Balance of each account at the start and end of each day with completed rows.
WITH r AS (
  SELECT DISTINCT t.id, t.account_id, CAST(t.date AS DATE) AS jour, t.amount, upper(trim(t.direction)) AS sens
  FROM transactions t
  WHERE lower(trim(t.status)) = 'completed' AND t.amount > 0 AND t.date IS NOT NULL AND upper(trim(t.direction)) IN ('C', 'D')
),
d AS (
  SELECT account_id, jour, coalesce(sum(amount) FILTER (sens = 'C'), 0) AS c, coalesce(sum(amount) FILTER (sens = 'D'), 0) AS d
  FROM r GROUP BY account_id, jour
)
SELECT x.account_id, x.jour,
  CAST(a.amount - coalesce(sum(y.c - y.d), 0) - x.c + x.d AS DECIMAL(27,2)) AS solde_debut,
  CAST(x.c AS DECIMAL(25,2)) AS total_credits, CAST(x.d AS DECIMAL(25,2)) AS total_debits,
  CAST(a.amount - coalesce(sum(y.c - y.d), 0) AS DECIMAL(27,2)) AS solde_fin
FROM d x JOIN accounts a ON a.id = x.account_id LEFT JOIN d y ON y.account_id = x.account_id AND y.jour > x.jour
GROUP BY x.account_id, x.jour, x.c, x.d, a.amount
