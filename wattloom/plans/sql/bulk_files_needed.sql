WITH needed AS (
    SELECT DISTINCT request_id, year(asked)::INTEGER AS file_year, if(month(asked) <= 6, 1, 2) AS file_half
    FROM (
        SELECT request_id,
               unnest(generate_series(window_start - INTERVAL 12 HOUR, window_end, INTERVAL 1 HOUR)) AS asked
        FROM api_requests
    )
)
SELECT request_id, file_year, file_half, count(file_id) AS n_files
FROM needed LEFT JOIN bulk_files USING (file_year, file_half)
GROUP BY ALL
