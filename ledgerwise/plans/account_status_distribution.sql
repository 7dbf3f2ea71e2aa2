-- Accounts per stored status.
SELECT statut, count(*) AS nb FROM accounts GROUP BY statut
