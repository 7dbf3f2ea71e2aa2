-- Months whose completed ATM withdrawals exceed three times their mean over up to three earlier active months.
WITH l AS (SELECT DISTINCT * FROM transactions),
m AS (
  SELECT a.id AS compte_id, year(l.date) AS annee, month(l.date) AS mois,
    sum(CASE WHEN l.type_id = 3 THEN l.amount ELSE 0 END) AS retraits_dab,
    sum(CASE WHEN l.type_id = 3 THEN CAST(l.amount * 100 AS HUGEINT) ELSE 0 END) AS r
  FROM l JOIN accounts a ON a.id = l.account_id JOIN customers c ON c.id = a.customer_id
  WHERE lower(trim(l.status)) = 'completed' AND l.amount > 0 AND l.date IS NOT NULL
  GROUP BY 1, 2, 3
),
w AS (
  SELECT *, sum(r) OVER p AS s, count(*) OVER p AS k
  FROM m WINDOW p AS (PARTITION BY compte_id ORDER BY annee, mois ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
b AS (SELECT *, (2 * s + k) // (2 * k) AS base FROM w WHERE k > 0)
SELECT compte_id, CAST(annee AS INTEGER) AS annee, CAST(mois AS INTEGER) AS mois, retraits_dab,
       CAST(base * 0.01 AS DECIMAL(29, 2)) AS moy_retraits_3m
FROM b WHERE base > 0 AND r > 3 * base
