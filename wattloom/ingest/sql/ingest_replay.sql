-- uses: current_readings loaded_records
SELECT route_key, respondent, period_utc, series_code, if(held.load_source IS NULL, 'inserted', 'changed') AS action,
       held.value AS old_value, batch.value AS new_value
FROM loaded_records batch LEFT JOIN current_readings held USING (route_key, respondent, period_utc, series_code)
WHERE run_mode = 'replay' AND (held.load_source IS NULL OR held.value IS DISTINCT FROM batch.value)
