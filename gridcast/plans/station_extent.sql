-- Station count and bounding box truncated to whole degrees.
WITH station_table AS (
  SELECT station_id, station_row, latitude, longitude, elevation_m, region, country2 FROM (
    SELECT '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' AS station_id, station_row, latitude, longitude,
           CAST(trunc(elevation_m) AS INTEGER) AS elevation_m,
           coalesce(region, '') AS region, coalesce(country2, '') AS country2,
           row_number() OVER (PARTITION BY '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' ORDER BY station_row) AS rn
    FROM stations) WHERE rn = 1
)
SELECT count(DISTINCT station_id) AS stations, trunc(min(latitude)) AS min_lat, trunc(max(latitude)) AS max_lat,
       trunc(min(longitude)) AS min_lon, trunc(max(longitude)) AS max_lon
FROM station_table
