-- uses: fuel_group_presence
WITH reasons AS (
    SELECT ba_code, active.utc_month, earlier.fuel_group, 'learned' AS reason
    FROM fuel_group_presence active JOIN fuel_group_presence earlier USING (ba_code)
    WHERE earlier.is_material AND earlier.utc_month <= active.utc_month
    UNION ALL
    SELECT ba_code, unnest((SELECT list(DISTINCT utc_month) FROM fuel_group_presence)), fuel_group, 'declared'
    FROM (
        SELECT ba_code, unnest([if(expects_solar, 'solar', NULL), if(expects_wind, 'wind', NULL)]) AS fuel_group
        FROM authorities
    )
    WHERE fuel_group IS NOT NULL
)
SELECT ba_code, utc_month, fuel_group,
       bool_or(reason = 'learned') AS is_learned, bool_or(reason = 'declared') AS is_declared
FROM reasons e
WHERE NOT EXISTS (
    SELECT 1 FROM fuel_retirements r
    WHERE r.ba_code = e.ba_code AND r.fuel_group = e.fuel_group AND r.retired_month <= e.utc_month
)
GROUP BY ALL
