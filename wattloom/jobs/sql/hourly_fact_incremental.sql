-- uses refreshed_fact: hourly_fact judged_hours=refreshed_hours
SELECT * FROM refreshed_fact
