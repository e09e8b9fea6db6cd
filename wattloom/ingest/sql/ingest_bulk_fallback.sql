-- uses: offered_observations bulk_agreement
SELECT route_key, respondent, period_utc, series_code, value, 'bulk' AS load_source,
       if(held_source IS NULL, 'inserted', 'replaced') AS action
FROM offered_observations JOIN bulk_agreement USING (route_key, respondent)
WHERE status = 'believed' AND coalesce(held_source, 'bulk') = 'bulk'
