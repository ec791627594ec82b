-- Rows of the newest deliveries that each download request selects, with the file they are served in.
WITH latest AS (
  SELECT time, latitude, longitude, CASE WHEN CAST(t2m AS VARCHAR) ILIKE '%nan' THEN NULL ELSE t2m END AS t2m, CASE WHEN CAST(d2m AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d2m END AS d2m, CASE WHEN CAST(u10 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u10 END AS u10, CASE WHEN CAST(v10 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE v10 END AS v10, CASE WHEN CAST(u100 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u100 END AS u100, CASE WHEN CAST(v100 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE v100 END AS v100, CASE WHEN CAST(tcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tcc END AS tcc, CASE WHEN CAST(hcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE hcc END AS hcc, CASE WHEN CAST(mcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE mcc END AS mcc, CASE WHEN CAST(lcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE lcc END AS lcc, CASE WHEN CAST(ssrd AS VARCHAR) ILIKE '%nan' THEN NULL ELSE ssrd END AS ssrd, CASE WHEN CAST(fdir AS VARCHAR) ILIKE '%nan' THEN NULL ELSE fdir END AS fdir, CASE WHEN CAST(z AS VARCHAR) ILIKE '%nan' THEN NULL ELSE z END AS z, date_trunc('month', time) AS period
  FROM (SELECT *, row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY ingested_at DESC, source_file DESC) AS rn
        FROM grid_hours) WHERE rn = 1
), us AS (
  SELECT * FROM latest
  WHERE latitude BETWEEN 24 AND 58 AND longitude BETWEEN -130 AND -60 AND time >= '2024-01-01' AND time < '2025-01-01'
), months AS (
  SELECT period, (row_number() OVER (PARTITION BY year(period) ORDER BY period) - 1) // 3 AS batch
  FROM (SELECT DISTINCT period FROM us)
), files AS (
  SELECT period, strftime(min(period) OVER (PARTITION BY year(period), batch), '%Y%m') || '_'
                 || strftime(max(period) OVER (PARTITION BY year(period), batch), '%Y%m') || '.nc' AS file_name
  FROM months
)
SELECT 'us' AS request, file_name, time, latitude, longitude, t2m, d2m, u10, v10, u100, v100, tcc, hcc, mcc, lcc, ssrd, fdir, z
FROM us JOIN files USING (period)
UNION ALL
SELECT 'north_america', strftime(period, '%Y%m') || '.nc', time, latitude, longitude,
       t2m, d2m, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, ssrd, NULL, NULL
FROM latest
WHERE latitude BETWEEN 0 AND 80 AND longitude BETWEEN -170 AND -30 AND time >= '2021-01-01' AND time < '2025-01-01'
  AND hour(time) IN (0, 6, 12, 18)
