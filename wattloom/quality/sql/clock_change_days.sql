-- uses: demand_hours daily_completeness
SELECT ba_code, local_date, time_zone, hours_expected, hours_present, count(DISTINCT period_local) AS n_local_hours
FROM demand_hours JOIN daily_completeness USING (ba_code, local_date)
WHERE hours_expected <> 24
GROUP BY ALL
