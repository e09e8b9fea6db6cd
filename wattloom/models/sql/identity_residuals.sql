-- uses: judged_hours
SELECT ba_code, local_date, count(*) AS n_hours,
       quantile_cont(demand_error, 0.5) AS demand_identity_median_rel,
       quantile_cont(demand_error, 0.95) AS demand_identity_p95_rel,
       quantile_cont(fuel_error, 0.5) AS fuel_identity_median_rel,
       count(*) FILTER (has_total) AS n_fuel_hours
FROM (
    SELECT ba_code, local_date, is_fuel_reported AND NOT is_total_unsound AS has_total,
           if(demand_mwh <> 0, abs(residual / demand_mwh), NULL) AS demand_error,
           if(has_total AND net_generation_mwh <> 0, abs(total_fuel_mwh / net_generation_mwh - 1), NULL) AS fuel_error
    FROM judged_hours WHERE is_measurable
)
GROUP BY ALL
