-- The bulk observations from each pair's lookback to the run time, with the rows held for their keys.
-- uses: bulk_observations current_readings
SELECT route_key, respondent, period_utc, series_code, o.value,
       held.value AS held_value, held.load_source AS held_source
FROM bulk_observations o
JOIN ingest_watermarks USING (route_key, respondent)
LEFT JOIN current_readings held USING (route_key, respondent, period_utc, series_code)
WHERE period_utc BETWEEN max_period - INTERVAL 72 HOUR AND TIMESTAMP '2026-03-18 08:00'
