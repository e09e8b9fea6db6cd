-- uses: page_records
SELECT route_key, respondent, count(*) AS n_rows, count(*) - count(value) AS n_null_values, sum(value) AS value_sum,
       max(period_utc) AS max_period, 'fixtures' AS load_source
FROM (
    SELECT * FROM page_records WHERE NOT is_malformed
    QUALIFY row_number() OVER (
        PARTITION BY route_key, respondent, period_utc, series_code ORDER BY page_id DESC, record_no DESC
    ) = 1
)
GROUP BY ALL
