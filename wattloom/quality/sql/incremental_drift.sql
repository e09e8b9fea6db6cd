-- uses: refreshed_hours judged_hours
WITH cells AS (
    SELECT ba_code, period_utc, is_rebuilt IS NULL AS is_full, column_name, value
    FROM (SELECT * FROM refreshed_hours UNION ALL BY NAME SELECT * FROM judged_hours)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (demand_mwh, net_generation_mwh, total_interchange_mwh, total_fuel_mwh, net_load_mwh)
    )
)
SELECT ba_code, period_utc, column_name,
       max(value) FILTER (NOT is_full) AS incremental_value, max(value) FILTER (is_full) AS full_value
FROM cells
GROUP BY ALL
HAVING count(*) = 2 AND (count(value) = 1 OR max(value) - min(value) > 0.000001)
