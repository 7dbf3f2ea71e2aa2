-- New ledger ids following the ledger's maximum, one per distinct request in request_id order.
SELECT request_id, (SELECT coalesce(max(id), 0) FROM transactions) + row_number() OVER (ORDER BY request_id) AS id
FROM (SELECT DISTINCT request_id FROM transfer_requests)
