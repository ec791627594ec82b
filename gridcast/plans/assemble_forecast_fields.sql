-- The seven variables side by side per run, lead and point.
WITH selected AS (
  SELECT * FROM forecast_fields
  WHERE step_type = 'instant'
    AND ((type_of_level = 'heightAboveGround' AND (variable, level) IN (('t2m', 2), ('d2m', 2), ('u10', 10), ('v10', 10), ('u100', 100), ('v100', 100)))
         OR (type_of_level = 'atmosphere' AND variable = 'tcc'))
    AND lead_hours BETWEEN 0 AND 384 AND (lead_hours <= 120 OR lead_hours % 3 = 0)
), newest AS (
  SELECT * FROM selected QUALIFY row_number() OVER (
    PARTITION BY run_time, lead_hours, latitude, longitude, variable ORDER BY ingested_at DESC, value DESC NULLS LAST) = 1
), assembled AS (
  SELECT run_time, lead_hours, max(valid_time) FILTER (WHERE variable = 't2m') AS valid_time, latitude, longitude,
         max(value) FILTER (WHERE variable = 't2m') AS t2m,
         max(value) FILTER (WHERE variable = 'd2m') AS d2m,
         max(value) FILTER (WHERE variable = 'u10') AS u10,
         max(value) FILTER (WHERE variable = 'v10') AS v10,
         max(value) FILTER (WHERE variable = 'u100') AS u100,
         max(value) FILTER (WHERE variable = 'v100') AS v100,
         max(value) FILTER (WHERE variable = 'tcc') AS tcc
  FROM newest GROUP BY run_time, lead_hours, latitude, longitude
  HAVING count(*) FILTER (WHERE variable = 't2m') > 0
)
SELECT * FROM assembled
