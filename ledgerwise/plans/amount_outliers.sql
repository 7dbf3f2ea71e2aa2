-- Rows above three times their account's exact mean completed amount (compared in cents).
WITH l AS (SELECT DISTINCT * FROM transactions WHERE amount > 0 AND account_id IS NOT NULL),
s AS (
  SELECT account_id, sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(*) AS n
  FROM l WHERE lower(trim(status)) = 'completed' GROUP BY account_id
)
SELECT l.id, l.account_id, l.amount,
       CAST(((2 * s.cents * 10000 + s.n) // (2 * s.n)) * 0.000001 AS DECIMAL(19, 6)) AS avg_amount
FROM l JOIN s USING (account_id)
WHERE CAST(l.amount * 100 AS HUGEINT) * s.n > 3 * s.cents
