-- Requests staged as ledger rows, stamped with the batch's latest request time.
WITH r AS (SELECT DISTINCT * FROM transfer_requests)
SELECT request_id, amount, (SELECT max(requested_at) FROM transfer_requests) AS date, 'D' AS direction,
       'pending' AS status, CAST(NULL AS BIGINT) AS parent_transfer_id, devise, source_id AS account_id,
       CAST(1 AS BIGINT) AS type_id, CAST(2 AS BIGINT) AS payment_method_id, CAST(NULL AS BIGINT) AS card_id
FROM r
