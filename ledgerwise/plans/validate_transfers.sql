-- Each request judged alone against the unchanged accounts snapshot.
WITH r AS (SELECT DISTINCT * FROM transfer_requests),
j AS (
  SELECT r.*, s.id AS sid, s.amount AS sbal, s.statut AS sst, d.id AS did, d.statut AS dst
  FROM r LEFT JOIN accounts s ON s.id = r.source_id LEFT JOIN accounts d ON d.id = r.dest_id
),
k AS (
  SELECT *, CASE
    WHEN amount IS NULL OR devise IS NULL THEN 'invalid_input'
    WHEN amount <= 0 THEN 'amount_not_positive'
    WHEN source_id = dest_id THEN 'same_account'
    WHEN source_id IS NULL OR sid IS NULL THEN 'source_not_found'
    WHEN did IS NULL THEN 'dest_not_found'
    WHEN coalesce(lower(trim(sst)) <> 'active', true) THEN 'source_not_active'
    WHEN coalesce(lower(trim(dst)) <> 'active', true) THEN 'dest_not_active'
    WHEN sbal < amount THEN 'insufficient_funds'
  END AS reason FROM j
)
SELECT request_id, source_id, dest_id, amount, devise, reason IS NULL AS accepted,
  CASE reason WHEN 'amount_not_positive' THEN '45000' WHEN 'same_account' THEN '45000'
    WHEN 'source_not_found' THEN '45001' WHEN 'dest_not_found' THEN '45002' WHEN 'source_not_active' THEN '45003'
    WHEN 'dest_not_active' THEN '45004' WHEN 'insufficient_funds' THEN '45005' END AS code,
  reason
FROM k
