WITH held AS (SELECT DISTINCT respondent AS ba_code, period_utc FROM region_readings WHERE ingested_at < '2026-03-17'),
fuelled AS (SELECT DISTINCT respondent AS ba_code, period_utc FROM fuel_readings WHERE ingested_at < '2026-03-17'),
cutoffs AS (
    SELECT a.ba_code, max(h.period_utc) AS newest_period, max(f.period_utc) AS newest_fuel_period,
           greatest(coalesce(newest_fuel_period, newest_period), newest_period - INTERVAL 14 DAY)
               - INTERVAL 96 HOUR AS reprocess_from
    FROM authorities a
    LEFT JOIN held h ON h.ba_code = a.ba_code
    LEFT JOIN fuelled f ON f.ba_code = h.ba_code AND f.period_utc = h.period_utc
    GROUP BY a.ba_code
)
SELECT c.*,
       count(DISTINCT period_utc) FILTER (reprocess_from IS NULL OR period_utc > reprocess_from) AS n_hours_to_rebuild
FROM cutoffs c LEFT JOIN region_readings ON respondent = ba_code
GROUP BY ALL
