-- Distinct ledger rows per stored direction.
SELECT direction, count(*) AS nb FROM (SELECT DISTINCT * FROM transactions) GROUP BY direction
