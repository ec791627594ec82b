-- Change of final values from the preliminary release, per month and variable.
WITH final AS (
  SELECT * FROM grid_hours WHERE starts_with(source_file, 'era5_')
  QUALIFY row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY ingested_at DESC, source_file DESC) = 1
), pairs AS (
  SELECT CAST(date_trunc('month', p.time) AS DATE) AS period, unnest([{'variable': 't2m', 'f': f.t2m, 'p': p.t2m}, {'variable': 'd2m', 'f': f.d2m, 'p': p.d2m}, {'variable': 'u10', 'f': f.u10, 'p': p.u10}, {'variable': 'v10', 'f': f.v10, 'p': p.v10}, {'variable': 'u100', 'f': f.u100, 'p': p.u100}, {'variable': 'v100', 'f': f.v100, 'p': p.v100}, {'variable': 'tcc', 'f': f.tcc, 'p': p.tcc}, {'variable': 'hcc', 'f': f.hcc, 'p': p.hcc}, {'variable': 'mcc', 'f': f.mcc, 'p': p.mcc}, {'variable': 'lcc', 'f': f.lcc, 'p': p.lcc}, {'variable': 'ssrd', 'f': f.ssrd, 'p': p.ssrd}, {'variable': 'fdir', 'f': f.fdir, 'p': p.fdir}, {'variable': 'z', 'f': f.z, 'p': p.z}]) AS u
  FROM grid_hours p JOIN final f USING (time, latitude, longitude)
  WHERE starts_with(p.source_file, 'era5t_')
), diffs AS (
  SELECT period, u.variable AS variable, abs(CASE WHEN CAST(u.f AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u.f END - CASE WHEN CAST(u.p AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u.p END) AS d FROM pairs
)
SELECT period, variable, count(d) AS pairs, max(d) AS max_abs_diff, avg(d) AS mean_abs_diff
FROM diffs GROUP BY period, variable HAVING count(d) > 0
