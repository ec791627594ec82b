-- Export, staging and field-file names of every selected run, variable and lead.
WITH selected AS (
  SELECT * FROM forecast_fields
  WHERE step_type = 'instant'
    AND ((type_of_level = 'heightAboveGround' AND (variable, level) IN (('t2m', 2), ('d2m', 2), ('u10', 10), ('v10', 10), ('u100', 100), ('v100', 100)))
         OR (type_of_level = 'atmosphere' AND variable = 'tcc'))
    AND lead_hours BETWEEN 0 AND 384 AND (lead_hours <= 120 OR lead_hours % 3 = 0)
)
SELECT DISTINCT run_time, variable, lead_hours,
       'Forecast_NorthAmerica_Run' || strftime(run_time, '%Y-%m-%dT%HZ') AS run_name,
       strftime(run_time, '%Y%m%d%H') || '_' || lpad(CAST(lead_hours AS VARCHAR), 3, '0') AS field_label,
       variable || '_' || lpad(CAST(lead_hours AS VARCHAR), 3, '0') || '.csv' AS file_name
FROM selected
