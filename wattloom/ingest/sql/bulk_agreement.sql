-- uses: offered_observations
WITH tallies AS (
    SELECT route_key, respondent, max_period,
           count(*) FILTER (held_source = 'api') AS n_shared,
           count(*) FILTER (held_source = 'api' AND value IS NOT DISTINCT FROM held_value) AS n_equal,
           count(period_utc) FILTER (coalesce(held_source, 'bulk') = 'bulk') AS n_open,
           max(period_utc) FILTER (coalesce(held_source, 'bulk') = 'bulk') AS newest_open
    FROM (SELECT ba_code AS respondent, unnest(['region_data', 'fuel_mix']) AS route_key FROM authorities)
    LEFT JOIN ingest_watermarks USING (route_key, respondent)
    LEFT JOIN offered_observations USING (route_key, respondent)
    GROUP BY ALL
)
SELECT route_key, respondent,
       CASE WHEN max_period IS NULL THEN 'no_watermark'
            WHEN n_shared < 24 THEN 'too_few'
            WHEN n_equal < 0.8 * n_shared THEN 'disagrees'
            ELSE 'believed' END AS status,
       n_shared, n_equal, if(status = 'believed', n_open, 0) AS n_fill,
       if(status = 'believed', newest_open, NULL) AS newest_fill
FROM tallies
