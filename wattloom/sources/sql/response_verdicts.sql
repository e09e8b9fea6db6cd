-- uses: page_responses requested_records
WITH of_pages AS (
    SELECT request_id, count(*) AS n_pages, bool_or(response IS NULL) AS unreadable,
           max(coalesce(try_cast(json_extract_string(response, '$.total') AS BIGINT), 0))
               FILTER (response IS NOT NULL) AS total
    FROM page_responses GROUP BY request_id
),
of_records AS (
    SELECT request_id, count(*) AS n, bool_or(is_malformed) AS malformed, bool_or(is_stranger) AS stranger,
           bool_or(is_outside) AS outside, bool_or(has_bad_units) AS bad_units
    FROM requested_records GROUP BY request_id
)
SELECT request_id, coalesce(p.n_pages, 0) AS n_pages, coalesce(n, 0) AS n_records, coalesce(total, 0) AS declared_total,
       CASE WHEN p.n_pages IS NULL THEN 'no_answer'
            WHEN unreadable THEN 'bad_payload'
            WHEN n_records < declared_total THEN 'truncated'
            WHEN malformed THEN 'malformed'
            WHEN stranger THEN 'wrong_respondent'
            WHEN outside THEN 'outside_window'
            WHEN bad_units THEN 'bad_units'
            ELSE 'ok' END AS verdict
FROM api_requests
LEFT JOIN of_pages p USING (request_id)
LEFT JOIN of_records USING (request_id)
