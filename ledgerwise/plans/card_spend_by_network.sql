-- Completed card payments per calendar month and card network.
WITH l AS (
  SELECT DISTINCT * FROM transactions
  WHERE lower(trim(status)) = 'completed' AND upper(trim(direction)) = 'D' AND type_id = 2 AND amount > 0
    AND date IS NOT NULL AND card_id IS NOT NULL
)
SELECT CAST(year(l.date) AS INTEGER) AS annee, CAST(month(l.date) AS INTEGER) AS mois, c.card_network_id,
  count(*) AS nb_payments, sum(l.amount) AS total_amount, count(DISTINCT l.card_id) AS nb_cards,
  CAST(((2 * sum(CAST(l.amount * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(19, 2)) AS avg_payment
FROM l JOIN cards c ON c.id = l.card_id GROUP BY 1, 2, 3
