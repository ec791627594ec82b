-- Grid files, also in subfolders, that are empty or undated.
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
)
SELECT path, CASE WHEN size_bytes = 0 THEN 'empty' ELSE 'undated' END AS reason, size_bytes, modified_at
FROM catalog WHERE (folder = 'nc' OR starts_with(folder, 'nc/')) AND (size_bytes = 0 OR period IS NULL)
