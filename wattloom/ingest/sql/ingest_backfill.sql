-- uses: judged_requests requested_records
WITH windows AS (
    SELECT DISTINCT route_key, respondent, window_start, window_end, max_period,
           CASE WHEN window_end <= max_period THEN 'skipped' WHEN NOT is_closed THEN 'refused' END AS own_status
    FROM judged_requests LEFT JOIN ingest_watermarks USING (route_key, respondent)
    WHERE run_mode = 'backfill'
),
statuses AS (
    SELECT *, coalesce(
        own_status,
        if(bool_or(own_status = 'refused') OVER (PARTITION BY route_key, respondent ORDER BY window_start),
           'blocked', 'loaded')
    ) AS status
    FROM windows
),
winners AS (
    SELECT route_key, respondent, window_start, window_end, 'loaded' AS status, period_utc, value
    FROM requested_records
    WHERE run_mode = 'backfill' AND request_id IN (SELECT request_id FROM judged_requests WHERE is_accepted)
    QUALIFY row_number() OVER (
        PARTITION BY route_key, respondent, window_start, window_end, period_utc, series_code
        ORDER BY fetched_at DESC, page_id DESC, record_no DESC
    ) = 1
)
SELECT route_key, respondent, window_start, window_end, status, count(period_utc) AS n_keys, sum(value) AS value_sum,
       greatest(max_period, max(max(period_utc)) OVER (PARTITION BY route_key, respondent ORDER BY window_start))
           AS watermark_after
FROM statuses LEFT JOIN winners USING (route_key, respondent, window_start, window_end, status)
GROUP BY route_key, respondent, window_start, window_end, status, max_period
