-- uses: daily_mart hourly_fact
WITH days AS (
    SELECT ba_code, local_date, d.renewable_share AS share, sum(total_fuel_mwh) AS total,
           sum(renewable_mwh) AS renewable, sum(carbon_free_mwh) AS carbon_free
    FROM daily_mart d JOIN hourly_fact USING (ba_code, local_date)
    WHERE is_complete_day AND is_fuel_mix_complete_day
    GROUP BY ALL
)
SELECT ba_code, date_trunc('month', local_date)::DATE AS local_month, count(*) AS n_days,
       avg(share) AS avg_daily_renewable_share, sum(total) / 1000 AS total_gwh,
       sum(renewable) / nullif(sum(total), 0) AS renewable_share,
       sum(carbon_free) / nullif(sum(total), 0) AS carbon_free_share
FROM days GROUP BY ALL
