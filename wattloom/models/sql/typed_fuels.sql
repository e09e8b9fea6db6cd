-- The flagged fuel readings with their UTC month and, if the code is known, their type.
-- uses: fuel_flags
SELECT *, date_trunc('month', period_utc)::DATE AS utc_month, (fuel_group IN ('solar', 'wind')) IS TRUE AS is_vre
FROM fuel_flags LEFT JOIN fuel_types USING (fuel_code)
