-- uses: region_flags
SELECT ba_code, period_utc,
       amounts['D'] AS demand_mwh, amounts['NG'] AS net_generation_mwh, amounts['TI'] AS total_interchange_mwh,
       n_negative > 0 AS has_negative_anomaly, n_extreme > 0 AS has_extreme_outlier, n_missing > 0 AS has_missing_value
FROM (
    SELECT ba_code, period_utc, map_from_entries(list((metric_code, value_mwh))) AS amounts,
           count_if(is_negative_anomaly) AS n_negative, count_if(is_extreme_outlier) AS n_extreme,
           count_if(is_missing_value) AS n_missing
    FROM region_flags GROUP BY ALL
)
