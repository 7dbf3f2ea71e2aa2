-- The newest audit row by id.
SELECT * FROM audit_logs ORDER BY id DESC LIMIT 1
