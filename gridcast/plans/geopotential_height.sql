-- Surface height per cell from geopotential.
SELECT latitude, longitude, min(CASE WHEN CAST(z AS VARCHAR) ILIKE '%nan' THEN NULL ELSE z END / 9.81) AS min_height_m, max(CASE WHEN CAST(z AS VARCHAR) ILIKE '%nan' THEN NULL ELSE z END / 9.81) AS max_height_m, count(*) AS rows
FROM grid_hours WHERE CASE WHEN CAST(z AS VARCHAR) ILIKE '%nan' THEN NULL ELSE z END IS NOT NULL GROUP BY latitude, longitude
