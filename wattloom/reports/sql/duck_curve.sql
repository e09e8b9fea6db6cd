-- uses: hourly_profile profile_window
SELECT ba_code, local_hour, ba_name, local_month, n_days, avg_demand_mwh / 1000 AS demand_gw,
       avg_net_load_mwh / 1000 AS net_load_gw, list_sum([avg_solar_mwh, avg_wind_mwh, 0]) / 1000 AS wind_solar_gw
FROM hourly_profile SEMI JOIN profile_window USING (ba_code, local_month) JOIN authorities USING (ba_code)
