-- uses: hourly_profile
WITH lows AS (
    SELECT DISTINCT ON (ba_code, local_month)
           ba_code, local_month, local_hour AS midday_hour, avg_net_load_mwh / 1000 AS midday_min_gw
    FROM hourly_profile WHERE local_hour BETWEEN 9 AND 16
    ORDER BY midday_min_gw, local_hour
)
SELECT DISTINCT ON (ba_code, local_month)
       lows.*, local_hour AS evening_hour, avg_net_load_mwh / 1000 AS evening_peak_gw,
       evening_peak_gw - midday_min_gw AS ramp_gw, local_hour - midday_hour AS ramp_hours
FROM lows JOIN hourly_profile USING (ba_code, local_month)
WHERE local_hour >= midday_hour
ORDER BY evening_peak_gw DESC, local_hour
