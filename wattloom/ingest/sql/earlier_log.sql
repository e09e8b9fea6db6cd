-- The load logs before the latest load.
-- uses: load_log
SELECT * FROM load_log WHERE ingested_at < TIMESTAMP '2026-03-17'
