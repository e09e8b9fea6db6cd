-- The region hours of listed authorities, with their local time and balance.
-- uses: region_hourly
SELECT h.*, ba_region, time_zone,
       (period_utc AT TIME ZONE 'UTC') AT TIME ZONE time_zone AS period_local,
       period_local::DATE AS local_date,
       hour(period_local)::INTEGER AS local_hour,
       demand_mwh - (net_generation_mwh - total_interchange_mwh) AS residual,
       residual IS NOT NULL AS is_region_complete,
       (abs(residual) <= 5000 OR abs(residual) <= abs(demand_mwh) / 2) IS TRUE AS is_grid_identity_valid,
       is_region_complete AND NOT is_grid_identity_valid AS has_grid_implausible_value,
       is_grid_identity_valid AND NOT (has_negative_anomaly OR has_extreme_outlier) AS is_clean,
       is_region_complete AND NOT (has_negative_anomaly OR has_extreme_outlier OR has_missing_value) AS is_measurable
FROM region_hourly h JOIN authorities USING (ba_code)
