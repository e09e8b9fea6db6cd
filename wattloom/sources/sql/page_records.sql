-- uses: page_responses
WITH elements AS (
    SELECT page_id, route_key, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (SELECT page_id, route_key, json_extract(response, '$.data[*]') AS records FROM page_responses)
),
texts AS (
    SELECT page_id, record_no::INTEGER AS record_no, route_key,
           json_extract_string(record, '$.respondent') AS respondent,
           json_extract_string(record, '$.period') AS period,
           json_extract_string(record, if(route_key = 'region_data', '$.type', '$.fueltype')) AS series_code,
           trim(json_extract_string(record, '$.value'), ' ') AS amount,
           coalesce(json_extract_string(record, '$."value-units"'), '') AS value_units
    FROM elements
)
SELECT page_id, record_no, route_key, respondent,
       CASE WHEN regexp_full_match(period, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3])')
            THEN try_strptime(period, '%Y-%m-%dT%H') END AS period_utc,
       series_code,
       CASE WHEN regexp_full_match(amount, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(amount AS DOUBLE) END AS value,
       value_units,
       period_utc IS NULL OR respondent IS NULL OR series_code IS NULL AS is_malformed
FROM texts
