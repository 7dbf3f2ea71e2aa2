-- Each account's status after its latest valid change.
WITH c AS (
  SELECT DISTINCT change_id, account_id, lower(trim(new_statut)) AS v, changed_at FROM account_status_changes
  WHERE lower(trim(new_statut)) IN ('active', 'blocked', 'closed') AND account_id IN (SELECT id FROM accounts)
),
last AS (SELECT account_id, arg_max(v, (changed_at, change_id)) AS v, arg_max(change_id, (changed_at, change_id)) AS change_id
         FROM c GROUP BY account_id)
SELECT a.id, a.statut AS statut_before, coalesce(last.v, a.statut) AS statut_after, last.change_id
FROM accounts a LEFT JOIN last ON last.account_id = a.id
