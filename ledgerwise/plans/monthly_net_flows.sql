-- Completed credits, debits and net flow per calendar month and NFC account type.
WITH l AS (
  SELECT DISTINCT * FROM transactions
  WHERE lower(trim(status)) = 'completed' AND upper(trim(direction)) IN ('C', 'D') AND amount > 0 AND date IS NOT NULL
)
SELECT CAST(year(l.date) AS INTEGER) AS annee, CAST(month(l.date) AS INTEGER) AS mois, nfc_normalize(a.type) AS type_compte,
  coalesce(sum(l.amount) FILTER (WHERE upper(trim(l.direction)) = 'C'), 0) AS total_credits,
  coalesce(sum(l.amount) FILTER (WHERE upper(trim(l.direction)) = 'D'), 0) AS total_debits,
  coalesce(sum(l.amount) FILTER (WHERE upper(trim(l.direction)) = 'C'), 0)
    - coalesce(sum(l.amount) FILTER (WHERE upper(trim(l.direction)) = 'D'), 0) AS net_flow
FROM l JOIN accounts a ON a.id = l.account_id GROUP BY 1, 2, 3
