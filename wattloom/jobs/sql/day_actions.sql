-- What an incremental publication does with each local date of the fact.
-- uses: judged_hours current_readings
WITH loads AS (
    SELECT respondent AS ba_code, period_utc, max(ingested_at) AS loaded_at FROM current_readings GROUP BY ALL
),
reasons AS (
    SELECT local_date,
           CASE WHEN local_date + 4 >= max(local_date) OVER () THEN 'recent'
                WHEN max(loaded_at) >= TIMESTAMP '2026-03-16 08:00' THEN 'touched'
                ELSE 'kept' END AS reason
    FROM judged_hours LEFT JOIN loads USING (ba_code, period_utc)
    GROUP BY local_date
)
SELECT local_date, if(count_if(reason = 'touched') OVER () > 31, 'full', reason) AS action FROM reasons
