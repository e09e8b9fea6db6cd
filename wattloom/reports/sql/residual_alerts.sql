-- uses: identity_residuals
SELECT ba_code, local_date, demand_identity_p95_rel AS p95_rel,
       median(demand_identity_p95_rel) OVER baseline AS baseline_rel, count(*) OVER baseline AS n_baseline_days
FROM identity_residuals WHERE demand_identity_p95_rel IS NOT NULL
WINDOW baseline AS (
    PARTITION BY ba_code ORDER BY local_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY n_baseline_days >= 7 AND p95_rel > 2 * baseline_rel
