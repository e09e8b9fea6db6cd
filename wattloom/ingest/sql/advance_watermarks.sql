-- uses: loaded_records
WITH loaded AS (
    SELECT route_key, respondent, max(period_utc) AS newest
    FROM loaded_records WHERE run_mode = 'incremental' GROUP BY ALL
)
SELECT route_key, respondent, w.max_period AS old_max_period, greatest(w.max_period, newest) AS max_period,
       newest IS NOT NULL AND (w.max_period IS NULL OR newest > w.max_period) AS has_moved
FROM ingest_watermarks w FULL JOIN loaded USING (route_key, respondent)
