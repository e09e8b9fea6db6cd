-- uses: judged_hours region_flags
WITH due AS (SELECT ba_code, period_utc FROM region_flags SEMI JOIN authorities USING (ba_code)),
held AS (SELECT ba_code, period_utc FROM judged_hours)
SELECT *, 'missing_from_fct' AS issue FROM (FROM due EXCEPT FROM held)
UNION ALL
SELECT *, 'not_in_source' FROM (FROM held EXCEPT FROM due)
