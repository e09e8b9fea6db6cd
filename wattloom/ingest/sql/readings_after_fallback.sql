-- uses: current_readings ingest_bulk_fallback
SELECT * FROM current_readings ANTI JOIN ingest_bulk_fallback USING (route_key, respondent, period_utc, series_code)
UNION ALL BY NAME
SELECT * EXCLUDE (action), 'megawatthours' AS value_units, TIMESTAMP '2026-03-18 08:00' AS ingested_at
FROM ingest_bulk_fallback
