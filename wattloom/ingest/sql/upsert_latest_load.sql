-- uses: current_readings
-- uses held: current_readings load_log=earlier_log
SELECT route_key, respondent, period_utc, series_code, batch.value, batch.load_source,
       held.value AS old_value, held.load_source AS old_source,
       CASE WHEN held.ingested_at IS NULL THEN 'inserted'
            WHEN held.value IS DISTINCT FROM batch.value THEN 'changed'
            ELSE 'unchanged' END AS action
FROM current_readings batch LEFT JOIN held USING (route_key, respondent, period_utc, series_code)
WHERE batch.ingested_at >= TIMESTAMP '2026-03-17'
