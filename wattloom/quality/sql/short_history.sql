SELECT ba_code, (SELECT min(period_utc) FROM region_readings WHERE respondent = ba_code) AS oldest_period
FROM authorities
WHERE ba_code NOT IN (SELECT respondent FROM region_readings WHERE period_utc <= TIMESTAMP '2025-11-15')
