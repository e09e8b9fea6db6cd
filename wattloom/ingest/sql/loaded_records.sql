-- The winning records of the nightly load and of the replay.
-- uses: judged_requests requested_records
WITH considered AS (
    SELECT * FROM judged_requests
    WHERE run_mode = 'incremental' OR (run_mode = 'replay' AND window_start >= TIMESTAMP '2026-02-01')
),
loading AS (
    SELECT request_id FROM considered q
    WHERE is_accepted AND NOT EXISTS (
        SELECT 1 FROM considered o
        WHERE o.run_mode = q.run_mode AND o.route_key = q.route_key AND o.respondent = q.respondent
          AND NOT o.is_closed AND o.window_start <= q.window_start
    )
)
SELECT run_mode, route_key, respondent, period_utc, series_code, value, value_units,
       fetched_at AS ingested_at, 'api' AS load_source
FROM requested_records SEMI JOIN loading USING (request_id)
QUALIFY row_number() OVER (
    PARTITION BY run_mode, route_key, respondent, period_utc, series_code
    ORDER BY fetched_at DESC, page_id DESC, record_no DESC
) = 1
