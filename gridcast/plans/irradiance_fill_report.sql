-- Irradiance values filled forward and left missing, per month.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY time, latitude, longitude
                                 ORDER BY ingested_at DESC, source_file DESC) AS rn
    FROM grid_hours) WHERE rn = 1
), conv AS (
  SELECT time, latitude, longitude, CAST(date_trunc('month', time) AS DATE) AS period,
         CAST(trunc(CASE WHEN CAST(ssrd AS VARCHAR) ILIKE '%nan' THEN NULL ELSE ssrd END / 3600) AS INTEGER) AS g, CAST(trunc(CASE WHEN CAST(fdir AS VARCHAR) ILIKE '%nan' THEN NULL ELSE fdir END / 3600) AS INTEGER) AS d
  FROM latest
), filled AS (
  SELECT period, g IS NULL AS g_miss, d IS NULL AS d_miss,
         last_value(g IGNORE NULLS) OVER w AS gf, last_value(d IGNORE NULLS) OVER w AS df
  FROM conv WINDOW w AS (PARTITION BY latitude, longitude, period ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), agg AS (
  SELECT period, 'global_irradiance_wm2' AS measure, count(*) FILTER (WHERE g_miss) AS raw_missing,
         count(*) FILTER (WHERE g_miss AND gf IS NOT NULL) AS filled, count(*) FILTER (WHERE g_miss AND gf IS NULL) AS "left"
  FROM filled GROUP BY period
  UNION ALL
  SELECT period, 'direct_irradiance_wm2', count(*) FILTER (WHERE d_miss),
         count(*) FILTER (WHERE d_miss AND df IS NOT NULL), count(*) FILTER (WHERE d_miss AND df IS NULL)
  FROM filled GROUP BY period
)
SELECT * FROM agg WHERE raw_missing > 0
