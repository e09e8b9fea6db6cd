-- The hourly fact with some working columns.
-- uses: demand_hours fuel_hourly
WITH joined AS (
    SELECT d.*, f.* EXCLUDE (ba_code, period_utc)
    FROM demand_hours d LEFT JOIN fuel_hourly f USING (ba_code, period_utc)
),
flagged AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'has_%'), COLUMNS('^has_.*') IS TRUE AS "\0",
           n_fuel_reports IS NOT NULL AS is_fuel_reported,
           list_bool_or([
               abs(amount) > 3 AND abs(amount) > 3 * abs(net_generation_mwh)
               FOR amount IN [coal_mwh, natural_gas_mwh, oil_mwh, nuclear_mwh, hydro_mwh, solar_mwh, wind_mwh,
                              geothermal_mwh, storage_mwh, other_mwh]
           ]) IS TRUE AS has_fuel_implausible_value
    FROM joined
)
SELECT *,
       true IN (has_fuel_missing_value, has_fuel_extreme_outlier, has_fuel_group_absent, has_fuel_implausible_value)
           AS is_total_unsound,
       is_grid_identity_valid AND is_fuel_reported AND true NOT IN (
           has_vre_missing_value, has_vre_absent, has_vre_negative_anomaly, has_fuel_extreme_outlier,
           has_fuel_implausible_value
       ) AS is_net_load_valid,
       (unmapped_fuel_reports = 0) IS TRUE AND NOT (is_total_unsound OR has_fuel_negative_anomaly) AS is_fuel_mix_valid,
       if(is_net_load_valid, list_sum([demand_mwh, -solar_mwh, -wind_mwh]), NULL) AS net_load_mwh,
       if(total_fuel_mwh <> 0, renewable_mwh / total_fuel_mwh, NULL) AS renewable_share,
       if(total_fuel_mwh <> 0, carbon_free_mwh / total_fuel_mwh, NULL) AS carbon_free_share
FROM flagged
