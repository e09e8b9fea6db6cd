-- uses: held_hours judged_hours day_actions
SELECT local_date, action, count(*) AS n_rows, sum(demand_mwh) AS demand_mwh
FROM (
    SELECT local_date, demand_mwh, true AS is_old FROM held_hours
    UNION ALL SELECT local_date, demand_mwh, false FROM judged_hours
)
JOIN day_actions USING (local_date)
WHERE is_old = (action = 'kept')
GROUP BY ALL
