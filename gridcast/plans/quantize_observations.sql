-- The eight bytes of each observation row and whether all fit.
WITH dedup AS (
  SELECT * FROM obs_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY line_no) = 1
), restored AS (
  SELECT *, try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ') AS time FROM (
    SELECT *, last_value(CASE WHEN trim(utc_iso) <> '' THEN utc_iso END IGNORE NULLS)
                OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS time_text,
              trim(utc_iso) = '' AS restored
    FROM dedup)
), ingested AS (
  SELECT file_name, line_no, time, who_am_i AS station_id,
         CASE WHEN regexp_full_match(trim(dew_point_f), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(dew_point_f) AS DOUBLE)) AS INTEGER) END AS dew_point_f,
         CASE WHEN regexp_full_match(trim(temp_f), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(temp_f) AS DOUBLE)) AS INTEGER) END AS temp_f,
         CASE WHEN regexp_full_match(trim(ghi_wm2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(ghi_wm2) AS DOUBLE)) AS INTEGER) END AS global_irradiance_wm2,
         CASE WHEN regexp_full_match(trim(cloud_pct), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(cloud_pct) AS DOUBLE)) AS INTEGER) END AS cloud_cover_pct,
         CASE WHEN regexp_full_match(trim(dni_wm2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(dni_wm2) AS DOUBLE)) AS INTEGER) END AS direct_irradiance_wm2,
         CASE WHEN regexp_full_match(trim(wind_mph), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(wind_mph) AS DOUBLE)) AS INTEGER) END AS wind_speed_mph,
         CASE WHEN regexp_full_match(trim(wind_dir_deg), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(wind_dir_deg) AS DOUBLE)) AS INTEGER) END AS wind_direction_deg,
         CASE WHEN regexp_full_match(trim(wind100_mph), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(wind100_mph) AS DOUBLE)) AS INTEGER) END AS wind_speed_100m_mph
  FROM restored WHERE time IS NOT NULL AND trim(who_am_i) <> ''
), b AS (
  SELECT file_name, line_no, coalesce(temp_f + 115, 255) AS temp_b, coalesce(dew_point_f + 115, 255) AS dew_b, coalesce(wind_speed_mph, 255) AS wind_b, coalesce(CAST(trunc((wind_direction_deg) / 5) AS INTEGER), 255) AS dir_b, coalesce(cloud_cover_pct, 255) AS cloud_b, coalesce(wind_speed_100m_mph, 255) AS wind100_b, coalesce(CAST(trunc((global_irradiance_wm2) / 5) AS INTEGER), 255) AS global_b, coalesce(CAST(trunc((direct_irradiance_wm2) / 5) AS INTEGER), 255) AS direct_b FROM ingested)
SELECT file_name, line_no, CASE WHEN temp_b BETWEEN 0 AND 255 THEN temp_b END AS temp_b, CASE WHEN dew_b BETWEEN 0 AND 255 THEN dew_b END AS dew_b, CASE WHEN wind_b BETWEEN 0 AND 255 THEN wind_b END AS wind_b, CASE WHEN dir_b BETWEEN 0 AND 255 THEN dir_b END AS dir_b, CASE WHEN cloud_b BETWEEN 0 AND 255 THEN cloud_b END AS cloud_b, CASE WHEN wind100_b BETWEEN 0 AND 255 THEN wind100_b END AS wind100_b, CASE WHEN global_b BETWEEN 0 AND 255 THEN global_b END AS global_b, CASE WHEN direct_b BETWEEN 0 AND 255 THEN direct_b END AS direct_b,
       temp_b BETWEEN 0 AND 255 AND dew_b BETWEEN 0 AND 255 AND wind_b BETWEEN 0 AND 255 AND dir_b BETWEEN 0 AND 255 AND cloud_b BETWEEN 0 AND 255 AND wind100_b BETWEEN 0 AND 255 AND global_b BETWEEN 0 AND 255 AND direct_b BETWEEN 0 AND 255 AS in_range
FROM b
