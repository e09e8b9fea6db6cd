-- uses: hourly_fact
SELECT ba_code, period_utc, COLUMNS('^is_|_implausible_') FROM hourly_fact
