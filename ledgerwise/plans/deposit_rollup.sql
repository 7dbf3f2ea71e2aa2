-- Year, month and type subtotals of the monthly deposit groups (mean of means, sum of distinct counts).
WITH l AS (SELECT DISTINCT * FROM transactions),
d AS (
  SELECT l.*, nfc_normalize(a.type) AS type_compte
  FROM l JOIN accounts a ON a.id = l.account_id
  WHERE l.type_id = 4 AND upper(trim(l.direction)) = 'C' AND lower(trim(l.status)) = 'completed'
    AND l.amount > 0 AND l.date IS NOT NULL
),
g AS (
  SELECT year(date) AS annee, month(date) AS mois, type_compte, count(*) AS nb, sum(amount) AS total,
         CAST(sum(CAST(amount * 100 AS HUGEINT)) AS DOUBLE) / count(*) AS mean_cents,
         count(DISTINCT account_id) AS comptes
  FROM d GROUP BY 1, 2, 3
),
r AS (
  SELECT annee, mois, type_compte, grouping(annee) AS ga, grouping(mois) AS gm, grouping(type_compte) AS gt,
         sum(nb) AS nb_depots, sum(total) AS montant_total_eur, avg(mean_cents) AS mean_cents,
         sum(comptes) AS nb_comptes_actifs
  FROM g GROUP BY ROLLUP (annee, mois, type_compte)
)
SELECT CASE WHEN ga = 1 THEN 'TOTAL GÉNÉRAL' ELSE CAST(annee AS VARCHAR) END AS annee,
       CASE WHEN gm = 1 THEN 'Sous-total' ELSE CAST(mois AS VARCHAR) END AS mois,
       CASE WHEN gt = 1 THEN 'Tous types' ELSE type_compte END AS type_compte,
       nb_depots, montant_total_eur,
       CAST(floor(mean_cents + 0.5) * 0.01 AS DECIMAL(19, 2)) AS montant_moyen_eur,
       nb_comptes_actifs, ga AS est_total_annee, gm AS est_total_mois, gt AS est_total_type
FROM r
