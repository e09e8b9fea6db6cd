-- uses: load_log
SELECT * EXCLUDE (reading_id)
FROM load_log
QUALIFY row_number() OVER (
    PARTITION BY route_key, respondent, period_utc, series_code ORDER BY ingested_at DESC, reading_id DESC
) = 1
