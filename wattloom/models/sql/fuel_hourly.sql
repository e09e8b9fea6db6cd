-- uses: typed_fuels absent_fuel_groups
WITH contributions AS (
    SELECT ba_code, period_utc, generation_mwh,
           unnest([coalesce(fuel_group, 'other'), if(is_renewable, 'renewable', NULL),
                   if(is_carbon_free, 'carbon_free', NULL), 'total_fuel']) AS counts_towards
    FROM typed_fuels
),
amounts AS (
    PIVOT contributions
    ON counts_towards IN ('coal', 'natural_gas', 'oil', 'nuclear', 'hydro', 'solar', 'wind', 'geothermal', 'storage',
                          'other', 'renewable', 'carbon_free', 'total_fuel')
    USING sum(generation_mwh) AS mwh
    GROUP BY ba_code, period_utc
),
findings AS (
    SELECT ba_code, period_utc, count(fuel_code) AS n_fuel_reports,
           count(*) - count(fuel_group) AS unmapped_fuel_reports,
           max(is_negative_anomaly) AS has_fuel_negative_anomaly,
           max(is_missing_value) AS has_fuel_missing_value,
           max(is_extreme_outlier) AS has_fuel_extreme_outlier,
           max(is_vre AND is_negative_anomaly) AS has_vre_negative_anomaly,
           max(is_vre AND is_missing_value) AS has_vre_missing_value,
           max(is_vre AND fuel_code IS NULL) AS has_vre_absent,
           max(fuel_code IS NULL) AS has_fuel_group_absent
    FROM (SELECT * FROM typed_fuels UNION ALL BY NAME SELECT * FROM absent_fuel_groups)
    GROUP BY ALL
)
SELECT ba_code, period_utc, COLUMNS('_reports$'), COLUMNS('_mwh$'), COLUMNS('^has_')
FROM findings JOIN amounts USING (ba_code, period_utc)
