-- Every row of an account-day with more than five completed or pending rows.
WITH l AS (SELECT DISTINCT * FROM transactions WHERE account_id IS NOT NULL AND date IS NOT NULL),
d AS (
  SELECT account_id, CAST(date AS DATE) AS jour, count(*) AS nb_jour
  FROM l WHERE lower(trim(status)) IN ('completed', 'pending')
  GROUP BY 1, 2 HAVING count(*) > 5
)
SELECT l.id, l.account_id, d.jour, d.nb_jour
FROM l JOIN d ON d.account_id = l.account_id AND d.jour = CAST(l.date AS DATE)
