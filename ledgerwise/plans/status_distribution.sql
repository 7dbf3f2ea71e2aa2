-- Distinct ledger rows per stored status, with the share rounded half-up to one decimal.
WITH l AS (SELECT DISTINCT * FROM transactions),
g AS (SELECT status, count(*) AS nb FROM l GROUP BY status)
SELECT status, nb,
       CAST(((2000 * nb + (SELECT count(*) FROM l)) // (2 * (SELECT count(*) FROM l))) * 0.1 AS DECIMAL(5, 1)) AS pct
FROM g
