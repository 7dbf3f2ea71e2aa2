-- Stretches of time in which an account kept one status, with the completed rows booked in each.
WITH c AS (
  SELECT account_id, changed_at, arg_max(lower(trim(new_statut)), change_id) AS statut
  FROM account_status_changes
  WHERE lower(trim(new_statut)) IN ('active', 'blocked', 'closed') AND changed_at IS NOT NULL
  GROUP BY account_id, changed_at
),
s AS (
  SELECT id AS account_id, CAST(NULL AS TIMESTAMP) AS du, lower(trim(statut)) AS statut FROM accounts
  UNION ALL SELECT account_id, changed_at, statut FROM c WHERE account_id IN (SELECT id FROM accounts)
),
l AS (SELECT *, lag(statut) OVER (PARTITION BY account_id ORDER BY du NULLS FIRST) AS avant FROM s),
p AS (
  SELECT account_id, statut, du, row_number() OVER w AS periode, lead(du) OVER w AS au
  FROM l WHERE du IS NULL OR statut IS DISTINCT FROM avant
  WINDOW w AS (PARTITION BY account_id ORDER BY du NULLS FIRST)
),
t AS (
  SELECT DISTINCT id, account_id, date, amount, upper(trim(direction)) AS sens
  FROM transactions WHERE lower(trim(status)) = 'completed' AND amount > 0 AND date IS NOT NULL
)
SELECT p.account_id, p.periode, p.statut, p.du AS valide_du, p.au AS valide_au, count(t.id) AS nb_tx,
  coalesce(sum(t.amount) FILTER (t.sens = 'D'), 0) AS total_debits,
  coalesce(sum(t.amount) FILTER (t.sens = 'C'), 0) AS total_credits
FROM p LEFT JOIN t ON t.account_id = p.account_id AND (p.du IS NULL OR t.date >= p.du) AND (p.au IS NULL OR t.date < p.au)
GROUP BY ALL
