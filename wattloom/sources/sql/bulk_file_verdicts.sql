-- uses: bulk_header_columns bulk_data_lines
WITH headers AS (
    SELECT file_id, max(column_no) AS last_column,
           count(*) FILTER (column_role <> 'fuel_mix') AS n_required,
           count(*) FILTER (column_role = 'fuel_mix') AS n_fuels,
           count(series_code) FILTER (column_role = 'fuel_mix') AS n_known,
           count(DISTINCT series_code) FILTER (column_role = 'fuel_mix') AS n_distinct
    FROM bulk_header_columns GROUP BY file_id
),
bodies AS (
    SELECT file_id, count(*) AS n_lines, count(period_utc) AS n_timed, min(width) AS narrowest
    FROM bulk_data_lines GROUP BY file_id
)
SELECT file_id,
       CASE WHEN line_text IS NULL THEN 'empty'
            WHEN n_required IS DISTINCT FROM 5 THEN 'missing_column'
            WHEN n_known < n_fuels THEN 'unknown_fuel'
            WHEN n_distinct < n_fuels THEN 'duplicate_fuel'
            WHEN n_fuels = 0 THEN 'no_fuel'
            WHEN narrowest < last_column THEN 'short_line'
            WHEN n_timed < n_lines THEN 'bad_time'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN coalesce(n_lines, 0) END AS n_data_lines
FROM bulk_files
LEFT JOIN (SELECT * FROM bulk_lines WHERE line_no = 1) USING (file_id)
LEFT JOIN headers USING (file_id)
LEFT JOIN bodies USING (file_id)
