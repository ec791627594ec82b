-- Months of 1940-2023 lacking a grid input, a CSV output or a binary output.
WITH catalog AS (
  SELECT path, size_bytes, modified_at, folder, name,
         CASE WHEN strpos(name, '.') > 0 THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) ELSE name END AS stem,
         CASE WHEN strpos(name, '.') > 0 THEN lower(regexp_extract(name, '\.([^.]*)$', 1)) ELSE '' END AS extension,
         CASE WHEN len(ym) >= 1 THEN make_date(CAST(substr(ym[1], 1, 4) AS INT), CAST(substr(ym[1], 5, 2) AS INT), 1) END AS period,
         CASE WHEN len(ym) >= 2 THEN make_date(CAST(substr(ym[2], 1, 4) AS INT), CAST(substr(ym[2], 5, 2) AS INT), 1) END AS period_end
  FROM (SELECT *, regexp_extract_all(name, '([1-3][0-9]{3})(0[1-9]|1[0-2])') AS ym FROM (
    SELECT path, size_bytes, modified_at,
           CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
           CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '([^/]*)$', 1) ELSE path END AS name
    FROM archive_files))
),
cal AS (SELECT CAST(t AS DATE) AS period FROM generate_series(TIMESTAMP '1940-01-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH) g(t)),
inp AS (
  SELECT DISTINCT CAST(t AS DATE) AS period FROM catalog,
    generate_series(CAST(period AS TIMESTAMP), CAST(CASE WHEN period_end > period THEN period_end ELSE period END AS TIMESTAMP), INTERVAL 1 MONTH) g(t)
  WHERE folder = 'nc' AND extension = 'nc' AND size_bytes > 0 AND period IS NOT NULL),
csv AS (SELECT DISTINCT period FROM catalog WHERE folder = 'csv1' AND extension = 'csv' AND size_bytes > 0 AND period IS NOT NULL),
pww AS (SELECT DISTINCT period FROM catalog WHERE folder = 'pww' AND extension = 'pww' AND size_bytes > 0 AND period IS NOT NULL)
SELECT * FROM (
  SELECT c.period, i.period IS NOT NULL AS has_input, s.period IS NOT NULL AS has_csv, p.period IS NOT NULL AS has_pww
  FROM cal c LEFT JOIN inp i ON i.period = c.period LEFT JOIN csv s ON s.period = c.period LEFT JOIN pww p ON p.period = c.period)
WHERE NOT (has_input AND has_csv AND has_pww)
