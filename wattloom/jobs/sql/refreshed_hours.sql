-- The held hours with each authority's trailing window replaced by the judged hours of today.
-- uses: held_hours judged_hours
WITH edges AS (
    SELECT ba_code, max(period_utc) AS newest, coalesce(max(if(is_fuel_reported, period_utc, NULL)), newest) AS edge
    FROM held_hours GROUP BY ba_code
),
rebuilt AS (
    SELECT h.* FROM judged_hours h
    WHERE NOT EXISTS (
        SELECT 1 FROM edges e
        WHERE e.ba_code = h.ba_code
          AND (date_diff('hour', h.period_utc, edge) >= 96 OR date_diff('hour', h.period_utc, newest) >= 14 * 24 + 96)
    )
)
SELECT *, false AS is_rebuilt FROM held_hours ANTI JOIN rebuilt USING (ba_code, period_utc)
UNION ALL BY NAME
SELECT *, true AS is_rebuilt FROM rebuilt
