-- Activity ranks, quartiles and percentile over all owned accounts; the 30 most active kept.
WITH l AS (SELECT DISTINCT * FROM transactions WHERE lower(trim(status)) = 'completed' AND amount > 0),
n AS (SELECT account_id, count(*) AS nb, sum(amount) AS vol, sum(CAST(amount * 100 AS HUGEINT)) AS cents FROM l GROUP BY account_id),
p AS (
  SELECT a.id, a.num_acc, a.type, nfc_normalize(a.type) AS t, a.statut, a.amount, c.name AS client,
         coalesce(n.nb, 0) AS nb, coalesce(n.vol, 0) AS vol, n.cents
  FROM accounts a JOIN customers c ON c.id = a.customer_id LEFT JOIN n ON n.account_id = a.id
),
r AS (
  SELECT *,
    dense_rank() OVER (ORDER BY nb DESC) AS rang_activite,
    dense_rank() OVER (PARTITION BY t ORDER BY nb DESC) AS rang_dans_type,
    ntile(4) OVER (ORDER BY nb DESC, id) AS qa,
    ntile(4) OVER (ORDER BY amount DESC, id) AS qs,
    rank() OVER (ORDER BY nb DESC) AS rk,
    count(*) OVER () AS total
  FROM p
)
SELECT id AS compte_id, rang_activite, rang_dans_type, client, num_acc, type AS type_compte, statut,
  nb AS nb_transactions, amount AS solde_actuel, vol AS volume_tx,
  CASE WHEN nb > 0 THEN CAST(((2 * cents + nb) // (2 * nb)) * 0.01 AS DECIMAL(19, 2)) ELSE 0 END AS montant_moyen_tx,
  'Q' || qa AS quartile_activite, 'Q' || qs AS quartile_solde,
  CAST(CASE WHEN total > 1 THEN ((2000 * (rk - 1) + (total - 1)) // (2 * (total - 1))) * 0.1 ELSE 0 END AS DECIMAL(4, 1)) || '%'
    AS percentile_activite
FROM r WHERE nb > 0
ORDER BY rang_activite, id LIMIT 30
