-- Each account's status at the batch's earliest request time, from the valid status changes.
WITH cutoff AS (SELECT min(requested_at) AS t FROM transfer_requests),
c AS (
  SELECT DISTINCT change_id, account_id, lower(trim(new_statut)) AS v, changed_at FROM account_status_changes
  WHERE lower(trim(new_statut)) IN ('active', 'blocked', 'closed') AND account_id IN (SELECT id FROM accounts)
    AND changed_at <= (SELECT t FROM cutoff)
),
last AS (SELECT account_id, arg_max(v, (changed_at, change_id)) AS v FROM c GROUP BY account_id)
SELECT a.id, coalesce(last.v, lower(trim(a.statut))) AS statut
FROM accounts a LEFT JOIN last ON last.account_id = a.id
