-- uses: load_log
SELECT DISTINCT route_key, respondent, period_utc,
       date_diff('hour', TIMESTAMP '2026-03-18 08:00', period_utc) AS hours_ahead,
       respondent IN (SELECT ba_code FROM authorities) AS is_listed
FROM load_log WHERE hours_ahead > 2
