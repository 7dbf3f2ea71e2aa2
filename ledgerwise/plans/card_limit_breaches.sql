-- Completed card payments or withdrawals above the card's own limit.
WITH l AS (
  SELECT DISTINCT * FROM transactions
  WHERE lower(trim(status)) = 'completed' AND upper(trim(direction)) = 'D' AND amount > 0
)
SELECT l.id, l.card_id, l.amount,
       CASE WHEN l.type_id = 2 THEN 'payment' ELSE 'withdrawal' END AS limit_kind,
       CASE WHEN l.type_id = 2 THEN c.payment_limit ELSE c.withdrawal_limit END AS card_limit
FROM l JOIN cards c ON c.id = l.card_id
WHERE (l.type_id = 2 AND l.amount > c.payment_limit) OR (l.type_id = 3 AND l.amount > c.withdrawal_limit)
