-- uses: typed_fuels expected_fuel_groups
SELECT ba_code, period_utc, fuel_group, fuel_group IN ('solar', 'wind') AS is_vre
FROM (SELECT DISTINCT ba_code, period_utc, utc_month FROM typed_fuels)
JOIN expected_fuel_groups USING (ba_code, utc_month)
EXCEPT
SELECT ba_code, period_utc, fuel_group, is_vre FROM typed_fuels
