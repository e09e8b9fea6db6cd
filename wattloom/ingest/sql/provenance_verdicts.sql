-- uses: load_log current_readings
WITH sources AS (
    SELECT respondent, load_source, true AS is_current FROM current_readings
    UNION ALL SELECT respondent, load_source, false FROM load_log
    UNION ALL SELECT ba_code, NULL, unnest([true, false]) FROM authorities
    UNION ALL SELECT NULL, NULL, unnest([true, false])
),
verdicts AS (
    SELECT if(grouping(respondent) = 1, 'store', 'respondent') AS scope, coalesce(respondent, '*') AS member,
           is_current, count(load_source) AS n_rows, count(*) FILTER (load_source = 'bulk') AS n_provisional,
           CASE WHEN count(load_source) = 0 THEN 'empty'
                WHEN bool_or(load_source NOT IN ('api', 'bulk', 'fixtures')) THEN 'unknown'
                WHEN bool_and(load_source IN ('api', 'bulk')) THEN 'real'
                WHEN bool_and(load_source = 'fixtures') THEN 'fixtures'
                ELSE 'mixed' END AS verdict
    FROM sources GROUP BY is_current, ROLLUP (respondent)
    HAVING grouping(respondent) = 1 OR respondent IS NOT NULL
)
SELECT scope, member AS respondent, now.verdict, ever.verdict AS verdict_ever, now.n_rows, now.n_provisional,
       now.verdict IN ('real', 'empty') AS may_load_real, now.verdict IN ('fixtures', 'empty') AS may_load_fixtures,
       now.verdict = 'real' AS may_publish
FROM verdicts now JOIN verdicts ever USING (scope, member)
WHERE now.is_current AND NOT ever.is_current
