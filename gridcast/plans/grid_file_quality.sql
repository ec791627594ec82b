-- Rows, times, cells, span and missing values of each delivered file.
SELECT source_file, count(*) AS rows, count(DISTINCT time) AS times, count(DISTINCT (latitude, longitude)) AS cells,
       min(time) AS first_time, max(time) AS last_time,
       CAST(sum(CAST(t2m IS NULL AS INTEGER) + CAST(d2m IS NULL AS INTEGER) + CAST(u10 IS NULL AS INTEGER) + CAST(v10 IS NULL AS INTEGER) + CAST(u100 IS NULL AS INTEGER) + CAST(v100 IS NULL AS INTEGER) + CAST(tcc IS NULL AS INTEGER) + CAST(hcc IS NULL AS INTEGER) + CAST(mcc IS NULL AS INTEGER) + CAST(lcc IS NULL AS INTEGER) + CAST(ssrd IS NULL AS INTEGER) + CAST(fdir IS NULL AS INTEGER) + CAST(z IS NULL AS INTEGER)) AS BIGINT) AS null_values,
       CAST(sum(CAST(coalesce(CAST(t2m AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(d2m AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(u10 AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(v10 AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(u100 AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(v100 AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(tcc AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(hcc AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(mcc AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(lcc AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(ssrd AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(fdir AS VARCHAR) ILIKE '%nan', false) AS INTEGER) + CAST(coalesce(CAST(z AS VARCHAR) ILIKE '%nan', false) AS INTEGER)) AS BIGINT) AS nan_values,
       max(ingested_at) AS last_ingested
FROM grid_hours GROUP BY source_file
