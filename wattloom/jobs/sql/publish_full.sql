-- uses: hourly_fact daily_mart hourly_profile identity_residuals
SELECT table_name, partition_name, count(*) AS n_rows, count(DISTINCT ba_code) AS n_authorities,
       epoch(min(period_utc))::BIGINT AS first_epoch_second
FROM (
    SELECT 'hourly_fact' AS table_name, local_date::VARCHAR AS partition_name, ba_code, period_utc FROM hourly_fact
    UNION ALL SELECT 'daily_mart', 'all', ba_code, NULL FROM daily_mart
    UNION ALL SELECT 'hourly_profile', 'all', ba_code, NULL FROM hourly_profile
    UNION ALL SELECT 'identity_residuals', 'all', ba_code, NULL FROM identity_residuals
)
GROUP BY ALL
