-- Fields delivered more than once and whether a value changed.
WITH pt AS (
  SELECT run_time, variable, type_of_level, level, step_type, lead_hours, latitude, longitude,
         count(*) AS n, count(DISTINCT ingested_at) AS arrivals,
         count(DISTINCT coalesce(CAST(value AS VARCHAR), 'null')) > 1 AS changed
  FROM forecast_fields GROUP BY ALL)
SELECT run_time, variable, type_of_level, level, step_type, lead_hours,
       (SELECT count(DISTINCT ingested_at) FROM forecast_fields f WHERE f.run_time = pt.run_time AND f.variable = pt.variable
          AND f.type_of_level = pt.type_of_level AND f.level = pt.level AND f.step_type = pt.step_type AND f.lead_hours = pt.lead_hours) AS deliveries,
       CAST(sum(n) AS BIGINT) AS rows, bool_or(changed) AS changed
FROM pt GROUP BY run_time, variable, type_of_level, level, step_type, lead_hours
HAVING deliveries > 1 OR bool_or(n > arrivals)
