-- Per account and day: rows, burst-counting rows, completed debit and credit totals.
WITH l AS (SELECT DISTINCT * FROM transactions WHERE account_id IS NOT NULL AND date IS NOT NULL)
SELECT account_id, CAST(date AS DATE) AS jour, count(*) AS nb_rows,
  count(*) FILTER (WHERE lower(trim(status)) IN ('completed', 'pending')) AS nb_completed_pending,
  coalesce(sum(amount) FILTER (WHERE lower(trim(status)) = 'completed' AND amount > 0 AND upper(trim(direction)) = 'D'), 0) AS total_debits,
  coalesce(sum(amount) FILTER (WHERE lower(trim(status)) = 'completed' AND amount > 0 AND upper(trim(direction)) = 'C'), 0) AS total_credits
FROM l GROUP BY 1, 2
