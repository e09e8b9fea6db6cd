-- Both load logs in one shape, with NaN read as null.
SELECT route_key, respondent, period_utc, series_code, CASE WHEN NOT isnan(value) THEN value END AS value,
       value_units, ingested_at, load_source, reading_id
FROM (
    SELECT 'region_data' AS route_key, metric_code AS series_code, * EXCLUDE (metric_code) FROM region_readings
    UNION ALL BY NAME
    SELECT 'fuel_mix' AS route_key, fuel_code AS series_code, * EXCLUDE (fuel_code) FROM fuel_readings
)
