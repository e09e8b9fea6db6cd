-- uses: current_readings
SELECT respondent AS ba_code, period_utc, series_code AS metric_code,
       coalesce(MAP {'D': 'demand', 'NG': 'net_generation', 'TI': 'total_interchange'}[series_code], 'unknown')
           AS metric_name,
       value AS value_mwh,
       (value < 0 AND series_code IN ('D', 'NG')) IS TRUE AS is_negative_anomaly,
       (value NOT BETWEEN -500000 AND 500000) IS TRUE AS is_extreme_outlier,
       value IS NULL AS is_missing_value,
       ingested_at
FROM current_readings WHERE route_key = 'region_data'
