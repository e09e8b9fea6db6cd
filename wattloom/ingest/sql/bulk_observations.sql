-- uses: bulk_cells bulk_header_columns bulk_data_lines bulk_file_verdicts
WITH winners AS (
    SELECT file_id, line_no, respondent, period_utc
    FROM bulk_data_lines JOIN bulk_files USING (file_id) JOIN bulk_file_verdicts USING (file_id)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY respondent, period_utc ORDER BY file_year DESC, file_half DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT column_role AS route_key, respondent, period_utc, series_code,
       CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(cell AS DOUBLE) END AS value,
       file_id
FROM winners JOIN bulk_cells USING (file_id, line_no) JOIN bulk_header_columns USING (file_id, column_no)
WHERE series_code IS NOT NULL AND cell <> ''
