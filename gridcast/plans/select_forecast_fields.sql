-- Forecast messages and lead hours the exports use.
WITH selected AS (
  SELECT * FROM forecast_fields
  WHERE step_type = 'instant'
    AND ((type_of_level = 'heightAboveGround' AND (variable, level) IN (('t2m', 2), ('d2m', 2), ('u10', 10), ('v10', 10), ('u100', 100), ('v100', 100)))
         OR (type_of_level = 'atmosphere' AND variable = 'tcc'))
    AND lead_hours BETWEEN 0 AND 384 AND (lead_hours <= 120 OR lead_hours % 3 = 0)
)
SELECT * FROM selected
