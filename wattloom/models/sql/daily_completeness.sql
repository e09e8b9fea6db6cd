-- uses: judged_hours
SELECT ba_code, local_date, count(*) AS hours_present,
       ((epoch((local_date + 1)::TIMESTAMP AT TIME ZONE time_zone)
         - epoch(local_date::TIMESTAMP AT TIME ZONE time_zone)) / 3600)::BIGINT AS hours_expected,
       count(*) FILTER (is_clean) AS hours_valid,
       count(*) FILTER (NOT is_clean) AS n_anomalous_hours,
       count(*) FILTER (is_clean AND is_net_load_valid) AS hours_net_load_valid,
       count(*) FILTER (is_clean AND is_fuel_mix_valid) AS hours_fuel_mix_valid,
       count(*) FILTER (is_clean AND (is_total_unsound OR has_fuel_negative_anomaly)) AS n_fuel_anomalous_hours,
       hours_valid = hours_expected AS is_complete_day,
       hours_net_load_valid = hours_expected AS is_net_load_complete_day,
       hours_fuel_mix_valid = hours_expected AS is_fuel_mix_complete_day
FROM judged_hours
GROUP BY ba_code, local_date, time_zone
