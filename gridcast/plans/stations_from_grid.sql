-- One station per grid cell with elevation from geopotential.
SELECT '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' AS station_id, latitude, longitude,
       CAST(trunc(max(CASE WHEN CAST(z AS VARCHAR) ILIKE '%nan' THEN NULL ELSE z END / 9.81)) AS INTEGER) AS elevation_m, '' AS region, '' AS country2
FROM grid_hours GROUP BY latitude, longitude
