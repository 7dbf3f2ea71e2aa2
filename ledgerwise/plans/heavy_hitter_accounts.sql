-- Accounts holding at least one percent of the distinct ledger rows with an account.
WITH l AS (SELECT DISTINCT * FROM transactions WHERE account_id IS NOT NULL),
c AS (SELECT account_id, count(*) AS n FROM l GROUP BY account_id)
SELECT account_id, CAST(n AS DOUBLE) AS est_rows, CAST(n AS DOUBLE) / (SELECT count(*) FROM l) AS share
FROM c WHERE n >= 0.01 * (SELECT count(*) FROM l)
