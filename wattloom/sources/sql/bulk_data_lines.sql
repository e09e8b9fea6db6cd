-- The lines of listed authorities, with their width and their hour if it is readable.
-- uses: bulk_cells bulk_header_columns
SELECT file_id, line_no, respondent, width, date_trunc('hour', try_strptime(time, '%m/%d/%Y %I:%M:%S %p')) AS period_utc
FROM (
    SELECT file_id, line_no, count(*) AS width,
           max(cell) FILTER (column_role = 'authority') AS respondent,
           max(cell) FILTER (column_role = 'time') AS time
    FROM bulk_cells LEFT JOIN bulk_header_columns USING (file_id, column_no)
    WHERE line_no > 1
    GROUP BY ALL
)
WHERE respondent IN (SELECT ba_code FROM authorities)
