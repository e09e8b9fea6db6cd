-- uses: judged_hours
SELECT * EXCLUDE (ba_region, time_zone, residual, is_clean, is_measurable, is_total_unsound) FROM judged_hours
