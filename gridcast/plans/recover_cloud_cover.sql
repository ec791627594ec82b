-- Total cloud estimated from the layers where it is missing.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY time, latitude, longitude
                                 ORDER BY ingested_at DESC, source_file DESC) AS rn
    FROM grid_hours) WHERE rn = 1
)
SELECT time, latitude, longitude, (CASE WHEN CAST(hcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE hcc END + CASE WHEN CAST(mcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE mcc END + CASE WHEN CAST(lcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE lcc END) / 3 AS recovered
FROM latest WHERE CASE WHEN CAST(tcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tcc END IS NULL
