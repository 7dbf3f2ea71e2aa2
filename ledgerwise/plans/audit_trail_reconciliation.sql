-- Every posted transfer, and every ledger id an audit row names, with whether the audit trail tells it rightly.
WITH t AS (SELECT DISTINCT * FROM transactions),
ids AS (
  SELECT id FROM t WHERE type_id = 1 AND upper(trim(direction)) = 'D' AND lower(trim(status)) = 'completed'
    AND id IN (SELECT parent_transfer_id FROM t WHERE parent_transfer_id IS NOT NULL)
  UNION SELECT transaction_id FROM audit_logs WHERE transaction_id IS NOT NULL
),
n AS (
  SELECT i.id, count(a.id) AS nb, max(a.operation) AS operation
  FROM ids i LEFT JOIN audit_logs a ON a.transaction_id = i.id GROUP BY i.id
),
m AS (
  SELECT *, regexp_extract(operation,
    '^VIREMENT (-?[0-9]+(?:\.[0-9]+)?) (.*?) \| source:#([0-9]+) → dest:#([0-9]+) \| tx_debit:#([0-9]+) tx_credit:#([0-9]+)',
    ['amount', 'devise', 's', 'd', 'x', 'y']) AS p
  FROM n
)
SELECT m.id AS debit_id, m.nb AS nb_audits,
  CASE WHEN x.id IS NULL THEN 'no_transfer' WHEN m.nb = 0 THEN 'no_audit' WHEN m.nb > 1 THEN 'repeated'
    WHEN coalesce(p.x, '') = '' THEN 'unreadable'
    WHEN TRY_CAST(p.x AS BIGINT) = m.id AND x.amount = TRY_CAST(p.amount AS DECIMAL(30,4)) AND y.amount = x.amount
      AND x.devise = p.devise AND y.devise = p.devise AND x.account_id = TRY_CAST(p.s AS BIGINT)
      AND y.account_id = TRY_CAST(p.d AS BIGINT) AND y.parent_transfer_id = m.id THEN 'match'
    ELSE 'mismatch' END AS result
FROM m LEFT JOIN t x ON x.id = m.id LEFT JOIN t y ON y.id = TRY_CAST(m.p.y AS BIGINT)
