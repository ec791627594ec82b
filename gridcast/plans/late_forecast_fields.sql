-- Fields that arrived after the next run had started arriving.
WITH selected AS (
  SELECT * FROM forecast_fields
  WHERE step_type = 'instant'
    AND ((type_of_level = 'heightAboveGround' AND (variable, level) IN (('t2m', 2), ('d2m', 2), ('u10', 10), ('v10', 10), ('u100', 100), ('v100', 100)))
         OR (type_of_level = 'atmosphere' AND variable = 'tcc'))
    AND lead_hours BETWEEN 0 AND 384 AND (lead_hours <= 120 OR lead_hours % 3 = 0)
),
arr AS (SELECT run_time, variable, lead_hours, min(ingested_at) AS arrival FROM selected GROUP BY ALL),
starts AS (SELECT run_time, min(ingested_at) AS start FROM selected GROUP BY run_time)
SELECT a.run_time, a.variable, a.lead_hours, a.arrival, CAST(epoch(a.arrival) - epoch(a.run_time) AS BIGINT) AS delay_seconds
FROM arr a JOIN starts s ON s.run_time = a.run_time + INTERVAL 6 HOUR WHERE a.arrival > s.start
