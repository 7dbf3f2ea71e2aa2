-- Ledger rows on accounts whose present status is blocked.
SELECT DISTINCT t.id, t.account_id, t.date, t.amount, t.status
FROM transactions t
WHERE t.account_id IN (SELECT id FROM accounts WHERE lower(trim(statut)) = 'blocked')
