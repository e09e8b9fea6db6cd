-- uses: load_log
WITH failures AS (
    SELECT route_key, 'id_unique' AS test_name FROM load_log GROUP BY route_key, reading_id HAVING count(*) > 1
    UNION ALL SELECT route_key, 'key_unique' FROM load_log
              GROUP BY route_key, respondent, period_utc, series_code HAVING count(*) > 1
    UNION ALL SELECT route_key, 'value_not_null' FROM load_log WHERE value IS NULL
    UNION ALL SELECT route_key, 'source_accepted' FROM load_log WHERE load_source NOT IN ('api', 'bulk')
    UNION ALL SELECT route_key, 'authority_listed' FROM load_log ANTI JOIN authorities ON respondent = ba_code
    UNION ALL SELECT route_key, 'value_range' FROM load_log WHERE abs(value) > 500000
    UNION ALL SELECT route_key, 'non_negative' FROM load_log WHERE value < 0 AND series_code IN ('D', 'NG')
),
tests AS (
    SELECT *, unnest(['id_unique', 'key_unique', 'value_not_null', 'source_accepted', 'authority_listed', 'value_range',
                      'non_negative']) AS test_name
    FROM (VALUES ('region_data', 'region_readings'), ('fuel_mix', 'fuel_readings')) logs (route_key, table_name)
)
SELECT table_name, test_name, count(failures.test_name) AS n_failures,
       CASE WHEN n_failures = 0 THEN 'pass' WHEN n_failures <= 3 THEN 'warn' ELSE 'error' END AS status
FROM tests LEFT JOIN failures USING (route_key, test_name)
GROUP BY table_name, test_name
