-- Completed activity per account-month with trailing means over up to three earlier active months.
WITH l AS (SELECT DISTINCT * FROM transactions),
m AS (
  SELECT a.id AS compte_id, a.num_acc, c.name AS client,
         CAST(year(l.date) AS INTEGER) AS annee, CAST(month(l.date) AS INTEGER) AS mois,
         count(*) AS nb_tx, sum(l.amount) AS volume_mensuel,
         sum(CASE WHEN l.type_id = 3 THEN l.amount ELSE 0 END) AS retraits_dab
  FROM l JOIN accounts a ON a.id = l.account_id JOIN customers c ON c.id = a.customer_id
  WHERE lower(trim(l.status)) = 'completed' AND l.amount > 0 AND l.date IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
),
w AS (
  SELECT *,
    sum(CAST(nb_tx AS HUGEINT)) OVER p AS s_n, sum(volume_mensuel * 100) OVER p AS s_v,
    sum(retraits_dab * 100) OVER p AS s_r, count(*) OVER p AS k,
    lag(nb_tx) OVER (PARTITION BY compte_id ORDER BY annee, mois) AS nb_tx_mois_prec
  FROM m
  WINDOW p AS (PARTITION BY compte_id ORDER BY annee, mois ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT compte_id, num_acc, client, annee, mois, nb_tx, volume_mensuel, retraits_dab,
  CASE WHEN k > 0 THEN CAST(floor((2 * s_n * 100 + k) / (2 * k)) / 100 AS DECIMAL(19, 2)) END AS moy_nb_tx_3m,
  CASE WHEN k > 0 THEN CAST(floor((2 * CAST(s_v AS HUGEINT) + k) / (2 * k)) / 100 AS DECIMAL(29, 2)) END AS moy_volume_3m,
  CASE WHEN k > 0 THEN CAST(floor((2 * CAST(s_r AS HUGEINT) + k) / (2 * k)) / 100 AS DECIMAL(29, 2)) END AS moy_retraits_3m,
  nb_tx_mois_prec
FROM w
