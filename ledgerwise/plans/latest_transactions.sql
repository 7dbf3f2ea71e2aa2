-- The two newest distinct ledger rows by id.
SELECT * FROM (SELECT DISTINCT * FROM transactions) ORDER BY id DESC LIMIT 2
