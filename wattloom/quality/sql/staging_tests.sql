-- uses: region_flags fuel_flags region_hourly
SELECT test_name, n_failures, if(n_failures = 0, 'pass', severity) AS status
FROM (VALUES
    ('keys_unique', 'error',
     (SELECT count(*) FROM (SELECT 1 FROM region_flags GROUP BY ba_code, period_utc, metric_code HAVING count(*) > 1))
     + (SELECT count(*) FROM (SELECT 1 FROM fuel_flags GROUP BY ba_code, period_utc, fuel_code HAVING count(*) > 1))),
    ('metric_code_accepted', 'error', (SELECT count(*) FROM region_flags WHERE metric_code NOT IN ('D', 'NG', 'TI'))),
    ('demand_non_negative', 'error',
     (SELECT count(*) FROM region_hourly WHERE demand_mwh < 0 AND NOT has_negative_anomaly)),
    ('region_authority_listed', 'warn', (SELECT count(*) FROM region_flags ANTI JOIN authorities USING (ba_code))),
    ('fuel_authority_listed', 'warn', (SELECT count(*) FROM fuel_flags ANTI JOIN authorities USING (ba_code))),
    ('fuel_code_listed', 'warn', (SELECT count(*) FROM fuel_flags ANTI JOIN fuel_types USING (fuel_code))),
    ('total_fuel_non_negative', 'warn',
     (SELECT count(*) FROM (SELECT 1 FROM fuel_flags GROUP BY ba_code, period_utc HAVING sum(generation_mwh) < 0)))
) tests (test_name, severity, n_failures)
