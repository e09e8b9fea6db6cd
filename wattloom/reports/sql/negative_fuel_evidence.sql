-- uses: fuel_flags
SELECT ba_code, fuel_code, count(*) AS n_values, count(*) FILTER (generation_mwh < 0) AS n_negative,
       count(*) FILTER (is_negative_anomaly) AS n_flagged, min(generation_mwh) AS min_mwh,
       sum(generation_mwh) FILTER (generation_mwh < 0) AS negative_mwh,
       median(generation_mwh) FILTER (generation_mwh < 0) AS median_negative_mwh
FROM fuel_flags WHERE abs(generation_mwh) <= 500000
GROUP BY ALL HAVING min(generation_mwh) < 0
