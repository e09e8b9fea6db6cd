-- uses: judged_hours profile_days
SELECT ba_code, local_month, local_hour, count(*) AS n_hours, count(DISTINCT local_date) AS n_days,
       count(net_load_mwh) AS n_valid_net_load_hours,
       avg(COLUMNS('^(demand|net_load|solar|wind|natural_gas)_mwh$')) AS "avg_\0"
FROM judged_hours JOIN profile_days USING (ba_code, local_date)
GROUP BY ba_code, local_month, local_hour
