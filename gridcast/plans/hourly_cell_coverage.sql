-- Cells present and missing at every hour of the grid.
SELECT time, count(DISTINCT (latitude, longitude)) AS cells,
       (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM grid_hours)) - count(DISTINCT (latitude, longitude)) AS missing,
       count(DISTINCT source_file) AS files
FROM grid_hours GROUP BY time
