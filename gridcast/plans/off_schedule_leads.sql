-- Rows at lead hours outside the delivery schedule.
SELECT run_time, lead_hours, count(*) AS rows, count(DISTINCT variable) AS variables
FROM forecast_fields WHERE NOT (lead_hours BETWEEN 0 AND 384 AND (lead_hours <= 120 OR lead_hours % 3 = 0))
GROUP BY run_time, lead_hours
