-- uses: load_log
SELECT route_key, max(period_utc) AS newest_period,
       date_diff('hour', newest_period, TIMESTAMP '2026-03-18 08:00') AS age_hours,
       CASE WHEN age_hours <= 36 THEN 'pass' WHEN age_hours <= 96 THEN 'warn' ELSE 'error' END AS status
FROM (VALUES ('region_data'), ('fuel_mix')) routes (route_key) LEFT JOIN load_log USING (route_key)
GROUP BY route_key
