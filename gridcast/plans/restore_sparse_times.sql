-- The blanked time of every line restored from the nearest earlier line.
WITH dedup AS (
  SELECT * FROM obs_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY line_no) = 1
), restored AS (
  SELECT *, try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ') AS time FROM (
    SELECT *, last_value(CASE WHEN trim(utc_iso) <> '' THEN utc_iso END IGNORE NULLS)
                OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS time_text,
              trim(utc_iso) = '' AS restored
    FROM dedup)
)
SELECT file_name, line_no, time_text, time, restored FROM restored
