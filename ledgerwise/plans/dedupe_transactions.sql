-- One row per distinct ledger row.
SELECT DISTINCT * FROM transactions
