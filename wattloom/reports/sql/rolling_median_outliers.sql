-- uses: region_flags
SELECT *, (abs(demand_mwh - rolling_median_mwh) > abs(rolling_median_mwh) / 2) IS TRUE AS is_outlier
FROM (
    SELECT ba_code, period_utc, value_mwh AS demand_mwh, count(*) OVER past_week AS n_window_hours,
           if(n_window_hours >= 24, median(value_mwh) OVER past_week, NULL) AS rolling_median_mwh
    FROM region_flags WHERE metric_code = 'D' AND value_mwh IS NOT NULL
    WINDOW past_week AS (PARTITION BY ba_code ORDER BY period_utc RANGE INTERVAL 167 HOUR PRECEDING)
)
