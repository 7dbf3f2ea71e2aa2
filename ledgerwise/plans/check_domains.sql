-- Values outside the allowed ranges and enumerations (text ignoring case and trailing spaces).
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, CAST(id AS VARCHAR) AS key, 'domain:amount' AS rule FROM accounts WHERE amount < 0
  UNION ALL SELECT 'accounts', CAST(id AS VARCHAR), 'domain:statut' FROM accounts
    WHERE lower(rtrim(statut)) NOT IN ('active', 'blocked', 'closed')
  UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'domain:status' FROM cards
    WHERE lower(rtrim(status)) NOT IN ('active', 'blocked', 'expired', 'cancelled')
  UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'domain:payment_limit' FROM cards WHERE payment_limit <= 0
  UNION ALL SELECT 'cards', CAST(id AS VARCHAR), 'domain:withdrawal_limit' FROM cards WHERE withdrawal_limit <= 0
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'domain:amount' FROM transactions WHERE amount <= 0
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'domain:direction' FROM transactions
    WHERE lower(rtrim(direction)) NOT IN ('d', 'c')
  UNION ALL SELECT 'transactions', CAST(id AS VARCHAR), 'domain:status' FROM transactions
    WHERE lower(rtrim(status)) NOT IN ('pending', 'completed', 'failed', 'cancelled')
)
