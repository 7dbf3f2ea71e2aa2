-- Completed cash deposits per calendar month and NFC account type.
WITH l AS (SELECT DISTINCT * FROM transactions)
SELECT CAST(year(l.date) AS INTEGER) AS annee, CAST(month(l.date) AS INTEGER) AS mois,
       nfc_normalize(a.type) AS type, sum(l.amount) AS total
FROM l JOIN accounts a ON a.id = l.account_id
WHERE l.type_id = 4 AND upper(trim(l.direction)) = 'C' AND lower(trim(l.status)) = 'completed'
  AND l.amount > 0 AND l.date IS NOT NULL
GROUP BY 1, 2, 3
