-- Type x status counts and balances with both margins and a grand total.
WITH l AS (SELECT DISTINCT * FROM transactions WHERE lower(trim(status)) = 'completed' AND amount > 0),
n AS (SELECT account_id, count(*) AS nb FROM l GROUP BY account_id),
a AS (
  SELECT nfc_normalize(a.type) AS t, lower(trim(a.statut)) AS s, coalesce(n.nb, 0) AS nb, a.amount
  FROM accounts a LEFT JOIN n ON n.account_id = a.id
),
c AS (
  SELECT t, s, grouping(t) AS gt, grouping(s) AS gs, count(*) AS nb_comptes, sum(nb) AS total_transactions,
         sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(amount) AS k, sum(amount) AS solde_total
  FROM a GROUP BY CUBE (t, s)
)
SELECT CASE WHEN gt = 1 AND gs = 1 THEN '★ GRAND TOTAL' WHEN gt = 1 THEN '★ SOUS-TOTAL' ELSE t END AS type_compte,
       CASE WHEN gt = 1 AND gs = 1 THEN '★ TOUS' WHEN gs = 1 THEN '★ SOUS-TOTAL' ELSE s END AS statut,
       nb_comptes, total_transactions,
       CAST(sign(cents) * ((2 * abs(cents) + k) // (2 * k)) * 0.01 AS DECIMAL(24, 2)) AS solde_moyen,
       solde_total, gs AS est_sous_total_type, gt AS est_sous_total_statut
FROM c
