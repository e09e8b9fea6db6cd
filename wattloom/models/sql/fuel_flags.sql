-- uses: current_readings
SELECT respondent AS ba_code, period_utc, series_code AS fuel_code, value AS generation_mwh,
       -- The listed codes are the fuels that include storage.
       (value < -1000 AND series_code NOT IN ('PS', 'BAT', 'OES', 'SNB', 'WNB', 'UES', 'OTH')) IS TRUE
           AS is_negative_anomaly,
       (value NOT BETWEEN -500000 AND 500000) IS TRUE AS is_extreme_outlier,
       value IS NULL AS is_missing_value,
       ingested_at
FROM current_readings WHERE route_key = 'fuel_mix'
