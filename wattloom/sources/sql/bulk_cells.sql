-- Every field of every line of a known bulk file, without its quotes.
SELECT file_id, line_no, column_no::INTEGER AS column_no,
       CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS cell
FROM (
    SELECT file_id, line_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS column_no
    FROM (
        SELECT file_id, line_no,
               regexp_extract_all(if(line_no = 1, ltrim(line_text, chr(65279)), line_text) || ',',
                                  '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
        FROM bulk_lines SEMI JOIN bulk_files USING (file_id)
    )
)
