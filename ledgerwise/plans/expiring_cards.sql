-- Active cards expiring within 60 days of the latest ledger day, with the account's owner.
WITH d AS (SELECT CAST(max(date) AS DATE) AS as_of FROM transactions)
SELECT k.id AS card_id, k.account_id, a.customer_id, k.expiry_date, CAST(k.expiry_date - d.as_of AS INTEGER) AS days_left
FROM cards k CROSS JOIN d LEFT JOIN accounts a ON a.id = k.account_id
WHERE lower(trim(k.status)) = 'active' AND k.expiry_date BETWEEN d.as_of AND d.as_of + INTERVAL 60 DAY
