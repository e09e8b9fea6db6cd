-- uses: current_readings
SELECT route_key, code_kind, code, count(*) AS n_rows, min(period_utc) AS first_period, max(period_utc) AS last_period
FROM (
    SELECT route_key, period_utc, 'authority' AS code_kind, respondent AS code
    FROM current_readings ANTI JOIN authorities ON respondent = ba_code
    UNION ALL
    SELECT route_key, period_utc, 'fuel', series_code
    FROM current_readings ANTI JOIN fuel_types ON series_code = fuel_code WHERE route_key = 'fuel_mix'
    UNION ALL
    SELECT route_key, period_utc, 'metric', series_code
    FROM current_readings WHERE route_key = 'region_data' AND series_code NOT IN ('D', 'NG', 'TI')
)
GROUP BY ALL
