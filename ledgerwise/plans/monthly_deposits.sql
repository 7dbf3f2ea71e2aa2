-- Completed cash deposits per month and NFC account type with running total, change and best-month rank.
WITH l AS (SELECT DISTINCT * FROM transactions),
d AS (
  SELECT l.*, nfc_normalize(a.type) AS type_compte
  FROM l JOIN accounts a ON a.id = l.account_id
  WHERE l.type_id = 4 AND upper(trim(l.direction)) = 'C' AND lower(trim(l.status)) = 'completed'
    AND l.amount > 0 AND l.date IS NOT NULL
),
g AS (
  SELECT CAST(year(date) AS INTEGER) AS annee, CAST(month(date) AS INTEGER) AS mois, type_compte,
         count(*) AS nb_depots, sum(amount) AS montant_total_eur,
         sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(DISTINCT account_id) AS nb_comptes_actifs
  FROM d GROUP BY 1, 2, 3
)
SELECT annee, mois, type_compte, nb_depots, montant_total_eur,
  CAST(((2 * cents + nb_depots) // (2 * nb_depots)) * 0.01 AS DECIMAL(19, 2)) AS montant_moyen_eur,
  nb_comptes_actifs,
  sum(montant_total_eur) OVER (PARTITION BY type_compte ORDER BY annee, mois ROWS UNBOUNDED PRECEDING) AS cumul_depots_eur,
  montant_total_eur - lag(montant_total_eur) OVER (PARTITION BY type_compte ORDER BY annee, mois) AS variation_vs_mois_prec,
  rank() OVER (PARTITION BY type_compte ORDER BY montant_total_eur DESC) AS rang_meilleur_mois
FROM g
