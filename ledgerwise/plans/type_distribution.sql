-- Distinct ledger rows per stored type id.
SELECT type_id, count(*) AS nb FROM (SELECT DISTINCT * FROM transactions) GROUP BY type_id
