WITH lags AS (
    SELECT respondent, demand_at, fuel_at,
           floor((epoch_us(fuel_at) - epoch_us(demand_at)) / 60000000)::BIGINT AS minutes
    FROM (SELECT respondent, period_utc, min(ingested_at) AS demand_at FROM region_readings GROUP BY ALL)
    FULL JOIN (SELECT respondent, period_utc, min(ingested_at) AS fuel_at FROM fuel_readings GROUP BY ALL)
        USING (respondent, period_utc)
)
SELECT respondent, count(minutes) AS n_both, count(*) - count(fuel_at) AS n_region_only,
       count(*) - count(demand_at) AS n_fuel_only, quantile_cont(minutes, 0.5) AS median_lag_minutes,
       quantile_cont(minutes, 0.95) AS p95_lag_minutes, max(minutes) AS max_lag_minutes,
       count(*) FILTER (minutes > 5760) AS n_over_96h
FROM lags GROUP BY ALL
