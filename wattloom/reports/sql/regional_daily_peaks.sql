-- uses: demand_hours
WITH hours AS (
    SELECT coalesce(ba_region, 'unassigned') AS ba_region, period_utc::DATE AS utc_date, period_utc, ba_code, demand_mwh
    FROM demand_hours WHERE is_clean
),
joint AS (
    SELECT ba_region, utc_date, sum(demand_mwh) AS peak_mwh, period_utc AS peak_period, count(*) AS n_at_peak
    FROM hours GROUP BY ba_region, utc_date, period_utc
    QUALIFY row_number() OVER (PARTITION BY ba_region, utc_date ORDER BY peak_mwh DESC, period_utc) = 1
),
own AS (SELECT ba_region, utc_date, ba_code, max(demand_mwh) AS own_peak FROM hours GROUP BY ALL)
SELECT ba_region, utc_date, count(*) AS n_authorities, peak_mwh, peak_period, n_at_peak,
       sum(own_peak) AS sum_of_peaks_mwh, peak_mwh / nullif(sum(own_peak), 0) AS coincidence_factor
FROM joint JOIN own USING (ba_region, utc_date)
GROUP BY ba_region, utc_date, peak_mwh, peak_period, n_at_peak
