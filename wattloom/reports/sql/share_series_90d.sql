-- uses: daily_mart
SELECT ba_code, local_date, renewable_share, carbon_free_share
FROM daily_mart
QUALIFY local_date + 90 > max(local_date) OVER (PARTITION BY ba_code) AND is_complete_day AND is_fuel_mix_complete_day
