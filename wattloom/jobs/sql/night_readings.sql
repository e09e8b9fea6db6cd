-- The readings after the nightly load and, if some window was never answered, the fallback.
-- uses: ingest_incremental judged_requests
-- uses filled: readings_after_fallback current_readings=ingest_incremental ingest_watermarks=advance_watermarks
WITH silent AS (
    SELECT 1 FROM judged_requests WHERE run_mode = 'incremental'
    GROUP BY route_key, respondent, window_start, window_end HAVING bool_and(verdict = 'no_answer')
)
SELECT * FROM filled WHERE EXISTS (FROM silent)
UNION ALL BY NAME
SELECT * FROM ingest_incremental WHERE NOT EXISTS (FROM silent)
