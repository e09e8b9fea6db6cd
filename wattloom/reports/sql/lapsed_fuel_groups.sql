-- uses: typed_fuels expected_fuel_groups
WITH due AS (
    SELECT ba_code, fuel_group, is_declared
    FROM expected_fuel_groups
    SEMI JOIN (SELECT ba_code, max(utc_month) AS utc_month FROM typed_fuels GROUP BY ALL) USING (ba_code, utc_month)
),
seen AS (
    SELECT due.*, max(period_utc) AS last_seen FROM due LEFT JOIN typed_fuels USING (ba_code, fuel_group) GROUP BY ALL
)
SELECT ba_code, fuel_group, last_seen, count(*) AS n_hours_absent, is_declared
FROM seen JOIN (SELECT DISTINCT ba_code, period_utc FROM typed_fuels) USING (ba_code)
WHERE last_seen IS NULL OR period_utc > last_seen
GROUP BY ALL HAVING count(*) >= 24
