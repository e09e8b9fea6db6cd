-- uses: profile_days
SELECT ba_code, local_month, count(*) AS n_days, min(local_date) AS first_day, max(local_date) AS last_day,
       count(*) = date_diff('day', local_month, local_month + INTERVAL 1 MONTH) AS is_full_month
FROM profile_days
GROUP BY ba_code, local_month
QUALIFY local_month = max(local_month) OVER (PARTITION BY ba_code)
