-- Completed bank fees per calendar month and NFC account type.
WITH l AS (
  SELECT DISTINCT * FROM transactions
  WHERE lower(trim(status)) = 'completed' AND upper(trim(direction)) = 'D' AND type_id = 7 AND amount > 0 AND date IS NOT NULL
)
SELECT CAST(year(l.date) AS INTEGER) AS annee, CAST(month(l.date) AS INTEGER) AS mois, nfc_normalize(a.type) AS type_compte,
  count(*) AS nb_fees, sum(l.amount) AS total_fees, count(DISTINCT l.account_id) AS nb_accounts
FROM l JOIN accounts a ON a.id = l.account_id GROUP BY 1, 2, 3
