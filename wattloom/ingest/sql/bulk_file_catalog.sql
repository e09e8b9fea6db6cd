-- uses: bulk_file_verdicts bulk_data_lines
WITH lines AS (
    SELECT file_id, period_utc,
           EXISTS (
               SELECT 1 FROM ingest_watermarks w
               WHERE w.respondent = l.respondent AND route_key IN ('region_data', 'fuel_mix')
                 AND period_utc BETWEEN max_period - INTERVAL 72 HOUR AND TIMESTAMP '2026-03-18 08:00'
           ) AS is_wanted
    FROM bulk_data_lines l JOIN bulk_file_verdicts USING (file_id)
    WHERE verdict = 'ok'
)
SELECT file_id, verdict, min(period_utc) AS first_period, max(period_utc) AS last_period,
       count(*) FILTER (is_wanted) AS n_needed_lines, count(*) FILTER (is_wanted) > 0 AS is_needed,
       floor(epoch(TIMESTAMP '2026-03-18 08:00' - written_at) / 60)::BIGINT AS age_minutes
FROM bulk_files JOIN bulk_file_verdicts USING (file_id) LEFT JOIN lines USING (file_id)
GROUP BY file_id, verdict, written_at
