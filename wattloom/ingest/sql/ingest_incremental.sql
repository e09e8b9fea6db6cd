-- uses: current_readings loaded_records
WITH batch AS (SELECT * EXCLUDE (run_mode) FROM loaded_records WHERE run_mode = 'incremental')
SELECT * FROM current_readings ANTI JOIN batch USING (route_key, respondent, period_utc, series_code)
UNION ALL BY NAME
SELECT * FROM batch
