-- Each record with the request that it answers.
-- uses: page_records page_responses
SELECT r.*, q.request_id, q.run_mode, q.attempt, q.window_start, q.window_end, q.fetched_at,
       r.respondent <> q.respondent AS is_stranger,
       r.period_utc < q.window_start OR r.period_utc > q.window_end AS is_outside,
       r.value IS NOT NULL AND r.value_units <> 'megawatthours' AS has_bad_units
FROM page_records r
JOIN page_responses p USING (page_id)
JOIN api_requests q USING (request_id)
