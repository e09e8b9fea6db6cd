-- uses: region_flags fuel_flags region_hourly fuel_hourly hourly_fact daily_mart hourly_profile identity_residuals
SELECT table_name, ba_code, count(*) AS n_rows, sum(value) AS control_total
FROM (
    SELECT 'region_flags' AS table_name, ba_code, value_mwh AS value FROM region_flags
    UNION ALL SELECT 'fuel_flags', ba_code, generation_mwh FROM fuel_flags
    UNION ALL SELECT 'region_hourly', ba_code, demand_mwh FROM region_hourly
    UNION ALL SELECT 'fuel_hourly', ba_code, total_fuel_mwh FROM fuel_hourly
    UNION ALL SELECT 'hourly_fact', ba_code, net_load_mwh FROM hourly_fact
    UNION ALL SELECT 'daily_mart', ba_code, demand_gwh FROM daily_mart
    UNION ALL SELECT 'hourly_profile', ba_code, avg_net_load_mwh FROM hourly_profile
    UNION ALL SELECT 'identity_residuals', ba_code, demand_identity_p95_rel FROM identity_residuals
)
GROUP BY ALL
