-- Account-months raising volume, ATM, dormancy or frequency signals against up to three earlier active months.
WITH l AS (SELECT DISTINCT * FROM transactions),
m AS (
  SELECT a.id AS compte_id, a.num_acc, c.name AS client, year(l.date) AS annee, month(l.date) AS mois,
    count(*) AS nb_tx, sum(l.amount) AS volume_mensuel,
    sum(CASE WHEN l.type_id = 3 THEN l.amount ELSE 0 END) AS retraits_dab,
    sum(CAST(l.amount * 100 AS HUGEINT)) AS v,
    sum(CASE WHEN l.type_id = 3 THEN CAST(l.amount * 100 AS HUGEINT) ELSE 0 END) AS r
  FROM l JOIN accounts a ON a.id = l.account_id JOIN customers c ON c.id = a.customer_id
  WHERE lower(trim(l.status)) = 'completed' AND l.amount > 0 AND l.date IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
),
w AS (
  SELECT *, sum(v) OVER p AS sv, sum(r) OVER p AS sr, sum(CAST(nb_tx AS HUGEINT)) OVER p AS sn, count(*) OVER p AS k,
    lag(nb_tx) OVER (PARTITION BY compte_id ORDER BY annee, mois) AS prev
  FROM m WINDOW p AS (PARTITION BY compte_id ORDER BY annee, mois ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
b AS (
  SELECT *, (2 * sv + k) // (2 * k) AS bv, (2 * sr + k) // (2 * k) AS br, (2 * sn * 100 + k) // (2 * k) AS bn
  FROM w WHERE k > 0
),
s AS (
  SELECT *, concat_ws(' | ',
    CASE WHEN bv > 0 AND v > 2 * bv THEN 'Volume 2x moy. 3 mois (' || CAST(bv * 0.01 AS DECIMAL(38, 2)) || '€)' END,
    CASE WHEN br > 0 AND r > 3 * br THEN 'Retraits DAB 3x moy. (' || CAST(br * 0.01 AS DECIMAL(38, 2)) || '€)' END,
    CASE WHEN prev = 0 AND nb_tx > 5 THEN 'Inactif M-1, ' || nb_tx || ' tx ce mois' END,
    CASE WHEN bn > 0 AND nb_tx * 100 > 3 * bn THEN 'Freq. 3x moy. (' || CAST(bn * 0.01 AS DECIMAL(38, 2)) || ' tx/mois)' END
  ) AS sig
  FROM b
)
SELECT compte_id, annee || '-' || lpad(CAST(mois AS VARCHAR), 2, '0') AS periode, client, num_acc, nb_tx,
  volume_mensuel, retraits_dab, CAST(bv * 0.01 AS DECIMAL(29, 2)) AS moy_volume_3mois,
  CASE WHEN bv > 0 THEN CAST(CAST((2 * v * 100 + bv) // (2 * bv) AS HUGEINT) * 0.01 AS DECIMAL(38, 2))::VARCHAR ELSE '—' END
    AS ratio_vs_historique,
  sig AS signaux_anomalie
FROM s WHERE sig <> ''
