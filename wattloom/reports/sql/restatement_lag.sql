-- uses: load_log
WITH steps AS (
    SELECT route_key, respondent, (period_utc, series_code) AS key,
           CASE WHEN row_number() OVER deliveries > 1 AND value IS DISTINCT FROM lag(value) OVER deliveries
                THEN epoch_us(ingested_at) - epoch_us(min(ingested_at) OVER deliveries) END AS micros,
           3600000000 AS per_hour
    FROM load_log
    WINDOW deliveries AS (PARTITION BY route_key, respondent, period_utc, series_code ORDER BY ingested_at, reading_id)
)
SELECT route_key, respondent, count(DISTINCT key) AS n_keys,
       count(DISTINCT key) FILTER (micros IS NOT NULL) AS n_restated_keys, count(micros) AS n_restatements,
       count(*) FILTER (micros <= 72 * per_hour) AS n_within_72h,
       count(*) FILTER (micros <= 96 * per_hour) AS n_within_96h,
       count(*) FILTER (micros <= 14 * 24 * per_hour) AS n_within_14d,
       max(micros // per_hour) AS max_lag_hours
FROM steps GROUP BY ALL
