-- Fields present and missing per forecast run.
WITH selected AS (
  SELECT * FROM forecast_fields
  WHERE step_type = 'instant'
    AND ((type_of_level = 'heightAboveGround' AND (variable, level) IN (('t2m', 2), ('d2m', 2), ('u10', 10), ('v10', 10), ('u100', 100), ('v100', 100)))
         OR (type_of_level = 'atmosphere' AND variable = 'tcc'))
    AND lead_hours BETWEEN 0 AND 384 AND (lead_hours <= 120 OR lead_hours % 3 = 0)
),
expected AS (SELECT v || '_' || lpad(CAST(h AS VARCHAR), 3, '0') AS label FROM (VALUES ('t2m'), ('d2m'), ('u10'), ('v10'), ('u100'), ('v100'), ('tcc')) x(v),
               range(0, 385) r(h) WHERE h <= 120 OR h % 3 = 0),
runs AS (SELECT DISTINCT run_time FROM forecast_fields),
present AS (SELECT DISTINCT run_time, variable || '_' || lpad(CAST(lead_hours AS VARCHAR), 3, '0') AS label FROM selected),
missing AS (SELECT r.run_time, list(e.label ORDER BY e.label) AS missing FROM runs r, expected e
            WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.run_time = r.run_time AND p.label = e.label) GROUP BY r.run_time)
SELECT r.run_time, CAST((SELECT count(*) FROM present p WHERE p.run_time = r.run_time) AS INTEGER) AS present,
       coalesce(m.missing, CAST([] AS VARCHAR[])) AS missing, m.missing IS NULL AS complete,
       (SELECT max(ingested_at) FROM selected s WHERE s.run_time = r.run_time) AS last_arrival
FROM runs r LEFT JOIN missing m USING (run_time)
