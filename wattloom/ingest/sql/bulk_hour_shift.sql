-- uses: bulk_observations current_readings
WITH matches AS (
    SELECT route_key, respondent, shift_hours, count(*) AS n_shared,
           count(*) FILTER (moved.value IS NOT DISTINCT FROM held.value) AS n_equal
    FROM (
        SELECT * REPLACE (period_utc + to_hours(shift_hours) AS period_utc)
        FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS shift_hours FROM bulk_observations)
    ) moved
    JOIN current_readings held USING (route_key, respondent, period_utc, series_code)
    WHERE load_source = 'api'
    GROUP BY ALL
),
best AS (
    SELECT DISTINCT ON (route_key, respondent) route_key, respondent, shift_hours, true AS is_chosen
    FROM matches WHERE n_shared >= 24
    ORDER BY n_equal / n_shared DESC, abs(shift_hours), shift_hours
)
SELECT matches.*, n_equal / n_shared AS agreement, is_chosen IS TRUE AS is_best
FROM matches LEFT JOIN best USING (route_key, respondent, shift_hours)
