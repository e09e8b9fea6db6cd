-- The days that the hourly profile averages.
-- uses: daily_completeness
SELECT ba_code, local_date, date_trunc('month', local_date)::DATE AS local_month
FROM daily_completeness WHERE is_complete_day AND is_net_load_complete_day AND hours_expected = 24
