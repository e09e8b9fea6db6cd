-- uses: hourly_fact daily_mart hourly_profile identity_residuals
WITH keys AS (
    SELECT 'hourly_fact' AS table_name, count(*) AS n FROM hourly_fact GROUP BY ba_code, period_utc
    UNION ALL SELECT 'daily_mart', count(*) FROM daily_mart GROUP BY ba_code, local_date
    UNION ALL SELECT 'hourly_profile', count(*) FROM hourly_profile GROUP BY ba_code, local_month, local_hour
    UNION ALL SELECT 'identity_residuals', count(*) FROM identity_residuals GROUP BY ba_code, local_date
    UNION ALL SELECT unnest(['hourly_fact', 'daily_mart', 'hourly_profile', 'identity_residuals']), 0
),
of_fact AS (
    SELECT 'hourly_fact' AS table_name,
           count(*) FILTER (lowest >= 0 AND renewable_share NOT BETWEEN 0 AND 1) AS renewable_share_range,
           count(*) FILTER (lowest >= 0 AND carbon_free_share NOT BETWEEN 0 AND 1) AS carbon_free_share_range,
           count(*) - (SELECT count(*) FROM hourly_fact WHERE COLUMNS('^(ba_code|period_|local_|is_|has_)') IS NOT NULL)
               AS not_null,
           count(*) FILTER (local_hour NOT BETWEEN 0 AND 23) AS local_hour_range,
           count(*) FILTER (least(demand_mwh, net_generation_mwh) < 0 AND NOT has_negative_anomaly) AS non_negative,
           (count(*) FILTER (period_utc >= TIMESTAMP '2026-03-15 08:00') = 0)::BIGINT AS recency
    FROM (SELECT *, least(storage_mwh, solar_mwh, wind_mwh, other_mwh, 0) AS lowest FROM hourly_fact)
),
of_days AS (
    SELECT 'daily_mart' AS table_name,
           count(*) FILTER (lowest >= 0 AND renewable_share NOT BETWEEN 0 AND 1) AS renewable_share_range,
           count(*) FILTER (lowest >= 0 AND carbon_free_share NOT BETWEEN 0 AND 1) AS carbon_free_share_range,
           count(*) FILTER (demand_gwh < 0) AS non_negative,
           count(*) FILTER (hours_present NOT BETWEEN 1 AND 26) AS hours_present_range,
           count(*) FILTER (hours_expected NOT IN (23, 24, 25)) AS hours_expected_accepted,
           count(*) FILTER (load_factor NOT BETWEEN 0 AND 1) AS load_factor_range
    FROM (SELECT *, least(storage_gwh, solar_gwh, wind_gwh, 0) AS lowest FROM daily_mart)
)
SELECT *, CASE WHEN n_failures = 0 THEN 'pass'
               WHEN test_name = 'recency' OR test_name LIKE '%share%' THEN 'warn'
               ELSE 'error' END AS status
FROM (
    SELECT table_name, 'key_unique' AS test_name, count(*) FILTER (n > 1) AS n_failures FROM keys GROUP BY ALL
    UNION ALL (UNPIVOT of_fact ON COLUMNS(* EXCLUDE (table_name)))
    UNION ALL (UNPIVOT of_days ON COLUMNS(* EXCLUDE (table_name)))
)
