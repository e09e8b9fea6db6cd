-- uses: demand_identity_breaches fuel_identity_breaches unmapped_fuel_hours stale_fuel_hours unreconciled_hours
-- uses: judged_hours coverage_gaps
SELECT *, bool_and(status <> 'error') OVER () AS may_publish
FROM (
    SELECT test_name, n_failures, if(n_failures = 0, 'pass', severity) AS status
    FROM (
        SELECT 'demand_identity_breaches' AS test_name, count(*) AS n_failures, 'warn' AS severity
        FROM demand_identity_breaches
        UNION ALL SELECT 'fuel_identity_breaches', count(*), 'warn' FROM fuel_identity_breaches
        UNION ALL SELECT 'unmapped_fuel_hours', count(*), 'warn' FROM unmapped_fuel_hours
        UNION ALL SELECT 'fact_fuel_staleness', count(*), 'warn' FROM stale_fuel_hours
        UNION ALL SELECT 'fact_reconciliation', count(*), 'error' FROM unreconciled_hours
        UNION ALL SELECT 'future_hours', count(*), 'error' FROM judged_hours
                  WHERE period_utc > TIMESTAMP '2026-03-18 10:00'
        UNION ALL SELECT 'net_load_needs_identity', count(*), 'error' FROM judged_hours
                  WHERE NOT is_grid_identity_valid AND (is_net_load_valid OR net_load_mwh IS NOT NULL)
        UNION ALL SELECT 'coverage_gaps', count(*),
                         if(count(*) > 3 AND 3 * count(*) > (SELECT count(*) FROM authorities), 'error', 'warn')
                  FROM coverage_gaps
    )
)
