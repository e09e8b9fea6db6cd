-- uses: judged_hours fuel_hourly
SELECT ba_code, period_utc, if(is_fuel_reported, 'fuel_flags_stale', 'fuel_missing_from_fct') AS issue
FROM (
    SELECT ba_code, period_utc, is_fuel_reported, has_fuel_group_absent, has_vre_absent
    FROM judged_hours SEMI JOIN fuel_hourly USING (ba_code, period_utc)
    EXCEPT
    SELECT ba_code, period_utc, true, has_fuel_group_absent, has_vre_absent FROM fuel_hourly
)
