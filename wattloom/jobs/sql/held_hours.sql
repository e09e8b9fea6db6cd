-- The judged hours as they were before the latest load.
-- uses earlier_hours: judged_hours load_log=earlier_log
SELECT * FROM earlier_hours
