-- Busy months after at least one calendar month without completed activity.
WITH l AS (SELECT DISTINCT * FROM transactions),
m AS (
  SELECT a.id AS compte_id, year(l.date) AS annee, month(l.date) AS mois, count(*) AS nb_tx
  FROM l JOIN accounts a ON a.id = l.account_id JOIN customers c ON c.id = a.customer_id
  WHERE lower(trim(l.status)) = 'completed' AND l.amount > 0 AND l.date IS NOT NULL
  GROUP BY 1, 2, 3
),
g AS (
  SELECT *, annee * 12 + mois - lag(annee * 12 + mois) OVER (PARTITION BY compte_id ORDER BY annee, mois) AS gap FROM m
)
SELECT compte_id, CAST(annee AS INTEGER) AS annee, CAST(mois AS INTEGER) AS mois, nb_tx, CAST(gap - 1 AS INTEGER) AS months_idle
FROM g WHERE gap >= 2 AND nb_tx > 5
