-- uses: bulk_cells
WITH names AS (
    SELECT file_id, column_no, trim(regexp_replace(cell, '\s+', ' ', 'g')) AS column_name
    FROM bulk_cells WHERE line_no = 1
),
required (column_name, column_role, series_code) AS (
    VALUES ('Balancing Authority', 'authority', NULL),
           ('UTC Time at End of Hour', 'time', NULL),
           ('Demand (MW) (Adjusted)', 'region_data', 'D'),
           ('Net Generation (MW) (Adjusted)', 'region_data', 'NG'),
           ('Total Interchange (MW) (Adjusted)', 'region_data', 'TI')
)
SELECT file_id, max(column_no) AS column_no, column_name, column_role, series_code
FROM names JOIN required USING (column_name)
GROUP BY ALL
UNION ALL
SELECT file_id, column_no, column_name, 'fuel_mix', fuel_code
FROM names
LEFT JOIN bulk_fuel_labels ON lower(column_name) = 'net generation (mw) from ' || fuel_label || ' (adjusted)'
WHERE column_name LIKE 'Net Generation (MW) from _% (Adjusted)'
