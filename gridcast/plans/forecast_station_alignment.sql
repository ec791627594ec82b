-- Forecast points against listed stations, per run.
WITH selected AS (
  SELECT * FROM forecast_fields
  WHERE step_type = 'instant'
    AND ((type_of_level = 'heightAboveGround' AND (variable, level) IN (('t2m', 2), ('d2m', 2), ('u10', 10), ('v10', 10), ('u100', 100), ('v100', 100)))
         OR (type_of_level = 'atmosphere' AND variable = 'tcc'))
    AND lead_hours BETWEEN 0 AND 384 AND (lead_hours <= 120 OR lead_hours % 3 = 0)
), station_table AS (
  SELECT station_id, station_row, latitude, longitude, elevation_m, region, country2 FROM (
    SELECT '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' AS station_id, station_row, latitude, longitude,
           CAST(trunc(elevation_m) AS INTEGER) AS elevation_m,
           coalesce(region, '') AS region, coalesce(country2, '') AS country2,
           row_number() OVER (PARTITION BY '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' ORDER BY station_row) AS rn
    FROM stations) WHERE rn = 1
),
pts AS (SELECT DISTINCT run_time, '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN CASE WHEN longitude >= 180 THEN longitude - 360 ELSE longitude END < 0 THEN printf('%07.2f', CASE WHEN longitude >= 180 THEN longitude - 360 ELSE longitude END) ELSE printf('%06.2f', CASE WHEN longitude >= 180 THEN longitude - 360 ELSE longitude END) END || '/' AS station_id FROM selected),
f AS (SELECT p.run_time, p.station_id, s.station_id IS NOT NULL AS listed FROM pts p LEFT JOIN (SELECT DISTINCT station_id FROM station_table) s USING (station_id))
SELECT run_time, count(*) AS points, count(*) FILTER (WHERE listed) AS matched, count(*) FILTER (WHERE NOT listed) AS unmatched_points,
       (SELECT count(DISTINCT station_id) FROM station_table) - count(*) FILTER (WHERE listed) AS uncovered_stations
FROM f GROUP BY run_time
