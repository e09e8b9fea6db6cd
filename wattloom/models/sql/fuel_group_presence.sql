-- uses: typed_fuels
SELECT *, min(utc_month) FILTER (is_material) OVER (PARTITION BY ba_code, fuel_group) AS first_material_month
FROM (
    SELECT ba_code, fuel_group, utc_month, count(DISTINCT period_utc) AS n_hours, n_hours >= 100 AS is_material
    FROM typed_fuels WHERE fuel_group IS NOT NULL
    GROUP BY ba_code, fuel_group, utc_month
)
