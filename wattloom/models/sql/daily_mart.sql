-- uses: judged_hours daily_completeness
WITH days AS (
    SELECT ba_code, local_date,
           sum(COLUMNS('^(demand|solar|wind|storage|renewable|carbon_free|total_fuel)_mwh$')) AS "\1",
           min({negated: -demand_mwh, period: period_utc, hour: local_hour}) AS peak,
           min({amount: net_load_mwh, period: period_utc, hour: local_hour}) FILTER (is_net_load_valid) AS trough
    FROM judged_hours WHERE is_clean
    GROUP BY ba_code, local_date
)
SELECT c.*, demand / 1000 AS demand_gwh, -peak.negated AS peak_demand_mwh, peak.hour AS peak_demand_hour,
       if(peak.negated <> 0, demand / hours_valid / -peak.negated, NULL) AS load_factor,
       trough.amount AS min_net_load_mwh, trough.hour AS min_net_load_hour,
       if(total_fuel <> 0, renewable / total_fuel, NULL) AS renewable_share,
       if(total_fuel <> 0, carbon_free / total_fuel, NULL) AS carbon_free_share,
       solar / 1000 AS solar_gwh, wind / 1000 AS wind_gwh, storage / 1000 AS storage_gwh
FROM daily_completeness c JOIN days USING (ba_code, local_date)
