-- Hours and cells delivered more than once, and whether the copies differ.
SELECT time, latitude, longitude, count(*) AS copies, count(DISTINCT source_file) AS files,
       (count(DISTINCT coalesce(CAST(t2m AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(d2m AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(u10 AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(v10 AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(u100 AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(v100 AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(tcc AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(hcc AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(mcc AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(lcc AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(ssrd AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(fdir AS VARCHAR), 'null')) > 1 OR count(DISTINCT coalesce(CAST(z AS VARCHAR), 'null')) > 1) AS differing
FROM grid_hours GROUP BY time, latitude, longitude HAVING count(*) > 1
