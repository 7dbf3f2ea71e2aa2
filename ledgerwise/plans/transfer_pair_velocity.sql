-- Transfers of the same pair in the 24 hours up to each transfer.
WITH r AS (
  SELECT DISTINCT transfer_id, source_id, dest_id, executed_at, amount FROM instant_transfers
  WHERE amount > 0 AND source_id IS NOT NULL AND source_id <> dest_id
)
SELECT x.transfer_id, x.source_id, x.dest_id, x.executed_at, count(*) AS nb_24h, CAST(sum(y.amount) AS DECIMAL(25,2)) AS total_24h
FROM r x JOIN r y ON y.source_id = x.source_id AND y.dest_id = x.dest_id
  AND y.executed_at <= x.executed_at AND y.executed_at > x.executed_at - INTERVAL 24 HOUR
GROUP BY x.transfer_id, x.source_id, x.dest_id, x.executed_at
