-- One line per customer: accounts, balances, cards, saved payees and completed activity.
WITH l AS (SELECT DISTINCT * FROM transactions WHERE lower(trim(status)) = 'completed' AND amount > 0),
acc AS (
  SELECT customer_id, count(*) AS nb_accounts, sum(amount) AS total_balance FROM accounts GROUP BY customer_id
),
crd AS (
  SELECT a.customer_id, count(*) AS nb_cards FROM cards k JOIN accounts a ON a.id = k.account_id GROUP BY a.customer_id
),
ben AS (
  SELECT customer_id, count(DISTINCT beneficiary_id) AS nb_beneficiaries FROM registered_as
  WHERE beneficiary_id IN (SELECT id FROM beneficiaries) GROUP BY customer_id
),
tx AS (
  SELECT a.customer_id, count(*) AS nb_completed_tx, max(l.date) AS last_tx_date
  FROM l JOIN accounts a ON a.id = l.account_id GROUP BY a.customer_id
)
SELECT c.id AS customer_id, c.name, coalesce(acc.nb_accounts, 0) AS nb_accounts,
       coalesce(acc.total_balance, 0) AS total_balance, coalesce(crd.nb_cards, 0) AS nb_cards,
       coalesce(ben.nb_beneficiaries, 0) AS nb_beneficiaries, coalesce(tx.nb_completed_tx, 0) AS nb_completed_tx,
       tx.last_tx_date
FROM customers c
LEFT JOIN acc ON acc.customer_id = c.id LEFT JOIN crd ON crd.customer_id = c.id
LEFT JOIN ben ON ben.customer_id = c.id LEFT JOIN tx ON tx.customer_id = c.id
