-- Months of the grid in batches of at most three, never across a year end.
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', time) AS DATE) AS period FROM grid_hours),
numbered AS (SELECT period, (row_number() OVER (PARTITION BY year(period) ORDER BY period) - 1) // 3 AS batch FROM months)
SELECT period, strftime(min(period) OVER (PARTITION BY year(period), batch), '%Y%m') || '_' ||
               strftime(max(period) OVER (PARTITION BY year(period), batch), '%Y%m') AS label
FROM numbered
