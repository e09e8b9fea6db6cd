WITH ranges AS (
    SELECT run_mode, route_key, respondent, TIMESTAMP '2026-04-02 08:00' AS last_hour,
           CASE run_mode WHEN 'replay' THEN TIMESTAMP '2026-01-15'
                         WHEN 'backfill' THEN coalesce(max_period + INTERVAL 1 HOUR, TIMESTAMP '2025-10-01')
                         ELSE coalesce(max_period - INTERVAL 72 HOUR, TIMESTAMP '2025-10-01') END AS first_hour
    FROM (
        SELECT *, unnest(['incremental', 'backfill', 'replay']) AS run_mode
        FROM (SELECT ba_code AS respondent, unnest(['region_data', 'fuel_mix']) AS route_key FROM authorities)
    )
    LEFT JOIN ingest_watermarks USING (route_key, respondent)
)
SELECT run_mode, route_key, respondent, min(asked) AS window_start, max(asked) AS window_end
FROM (SELECT *, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS asked FROM ranges)
WHERE NOT (run_mode = 'backfill' AND first_hour = last_hour)
GROUP BY run_mode, route_key, respondent,
         CASE WHEN run_mode <> 'incremental' OR date_diff('hour', first_hour, last_hour) > 31 * 24
              THEN date_trunc('month', asked) END
