-- uses: hourly_fact
WITH dates AS (
    SELECT unnest(generate_series(min(period_utc)::DATE, max(period_utc)::DATE, INTERVAL 1 DAY))::DATE AS utc_date
    FROM hourly_fact
),
judged AS (
    SELECT utc_date, a.ba_code, count(*) FILTER (is_fuel_reported) < 20 AS fuel_low,
           count(*) FILTER (is_net_load_valid) < 20 AS net_load_low, count(*) FILTER (is_fuel_mix_valid) < 20 AS mix_low
    FROM dates
    JOIN (SELECT ba_code, min(period_utc) AS oldest FROM hourly_fact GROUP BY ALL) a
        ON oldest <= (utc_date - 2)::TIMESTAMP
    LEFT JOIN hourly_fact f ON f.ba_code = a.ba_code AND f.period_utc::DATE BETWEEN utc_date - 2 AND utc_date
    GROUP BY ALL
)
SELECT utc_date, count(ba_code) AS n_authorities, count(*) FILTER (fuel_low) AS n_fuel_low,
       count(*) FILTER (net_load_low) AS n_net_load_low, count(*) FILTER (mix_low) AS n_fuel_mix_low,
       count(*) FILTER (fuel_low OR net_load_low OR mix_low) AS n_failing,
       n_failing / nullif(n_authorities, 0) AS failing_share
FROM dates LEFT JOIN judged USING (utc_date)
GROUP BY utc_date
