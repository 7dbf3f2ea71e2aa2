-- Customers ranked by completed volume, deposits and count; volume rank <= 10.
WITH l AS (SELECT DISTINCT * FROM transactions),
r AS (
  SELECT l.*, c.id AS cid, c.name AS cname
  FROM l JOIN accounts a ON a.id = l.account_id JOIN customers c ON c.id = a.customer_id
  WHERE lower(trim(l.status)) = 'completed' AND l.amount > 0 AND l.date IS NOT NULL
),
g AS (
  SELECT cid AS client_id, any_value(cname) AS client, count(*) AS nb_transactions,
         sum(amount) AS volume_total_eur,
         sum(CASE WHEN upper(trim(direction)) = 'C' AND type_id = 4 THEN amount ELSE 0 END) AS total_depots_eur,
         sum(CASE WHEN upper(trim(direction)) = 'D' THEN amount ELSE 0 END) AS total_debits_eur
  FROM r GROUP BY cid
),
k AS (
  SELECT *, rank() OVER (ORDER BY volume_total_eur DESC) AS rang,
         rank() OVER (ORDER BY total_depots_eur DESC) AS rang_depots,
         rank() OVER (ORDER BY nb_transactions DESC) AS rang_activite
  FROM g
)
SELECT rang, client_id, client, nb_transactions, volume_total_eur, total_depots_eur, total_debits_eur,
       rang_depots, rang_activite
FROM k WHERE rang <= 10
