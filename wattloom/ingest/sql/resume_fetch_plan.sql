-- uses: ingest_resume judged_requests requested_records
WITH unfinished AS (
    SELECT p.*
    FROM (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS attempt
        FROM (SELECT ba_code AS respondent, unnest(['region_data', 'fuel_mix']) AS route_key FROM authorities)
    ) p
    LEFT JOIN ingest_resume USING (route_key, respondent)
    WHERE finished_attempt IS NULL OR finished_attempt >= attempt
),
first_open AS (
    SELECT route_key, respondent, attempt, min(window_start) AS first_open
    FROM unfinished JOIN (
        SELECT route_key, respondent, window_start, window_end, min(attempt) FILTER (is_accepted) AS closed_in
        FROM judged_requests WHERE run_mode = 'incremental' GROUP BY ALL
    ) USING (route_key, respondent)
    WHERE closed_in IS NULL OR closed_in >= attempt
    GROUP BY ALL
),
loaded AS (
    SELECT route_key, respondent, o.attempt, max(period_utc) AS newest
    FROM first_open o JOIN requested_records r USING (route_key, respondent)
    WHERE run_mode = 'incremental' AND r.attempt < o.attempt AND window_start < o.first_open
      AND request_id IN (SELECT request_id FROM judged_requests WHERE is_accepted)
    GROUP BY ALL
),
ranges AS (
    SELECT attempt, route_key, respondent, greatest(max_period, newest) AS watermark,
           coalesce(watermark - INTERVAL 72 HOUR, TIMESTAMP '2025-10-01') AS first_hour,
           TIMESTAMP '2026-03-18 08:00' AS last_hour
    FROM unfinished
    LEFT JOIN ingest_watermarks USING (route_key, respondent)
    LEFT JOIN loaded USING (route_key, respondent, attempt)
)
SELECT attempt, route_key, respondent, min(asked) AS window_start, max(asked) AS window_end, watermark
FROM (SELECT *, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS asked FROM ranges)
GROUP BY attempt, route_key, respondent, watermark,
         CASE WHEN date_diff('hour', first_hour, last_hour) > 31 * 24 THEN date_trunc('month', asked) END
