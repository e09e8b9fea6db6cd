-- uses: load_log
SELECT route_key, respondent, period_utc, series_code, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_loads,
       count(DISTINCT [value]) AS n_values,
       first(value ORDER BY ingested_at, reading_id) AS initial_value,
       last(value ORDER BY ingested_at, reading_id) AS current_value,
       max(value) - min(value) AS value_spread
FROM load_log GROUP BY ALL HAVING count(*) > 1
