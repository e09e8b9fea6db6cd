-- uses: load_log
SELECT route_key, respondent, period_utc + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', period_utc, next_hour) - 1 AS n_hours
FROM (
    SELECT *, lead(period_utc) OVER (PARTITION BY route_key, respondent ORDER BY period_utc) AS next_hour FROM load_log
)
WHERE n_hours > 0
