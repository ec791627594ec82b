-- Listed elevation against the grid height at the same point.
WITH station_table AS (
  SELECT station_id, station_row, latitude, longitude, elevation_m, region, country2 FROM (
    SELECT '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' AS station_id, station_row, latitude, longitude,
           CAST(trunc(elevation_m) AS INTEGER) AS elevation_m,
           coalesce(region, '') AS region, coalesce(country2, '') AS country2,
           row_number() OVER (PARTITION BY '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' ORDER BY station_row) AS rn
    FROM stations) WHERE rn = 1
), h AS (
  SELECT latitude, longitude, max(CASE WHEN CAST(z AS VARCHAR) ILIKE '%nan' THEN NULL ELSE z END / 9.81) AS grid_height_m FROM grid_hours WHERE CASE WHEN CAST(z AS VARCHAR) ILIKE '%nan' THEN NULL ELSE z END IS NOT NULL GROUP BY latitude, longitude)
SELECT station_id, elevation_m, grid_height_m, elevation_m - grid_height_m AS difference
FROM station_table JOIN h USING (latitude, longitude)
