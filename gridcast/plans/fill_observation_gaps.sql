-- NULL measures carried forward per station and month.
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
)
SELECT file_name, line_no, time, station_id,
       last_value(dew_point_f IGNORE NULLS) OVER w AS dew_point_f,
       last_value(temp_f IGNORE NULLS) OVER w AS temp_f,
       last_value(global_irradiance_wm2 IGNORE NULLS) OVER w AS global_irradiance_wm2,
       last_value(cloud_cover_pct IGNORE NULLS) OVER w AS cloud_cover_pct,
       last_value(direct_irradiance_wm2 IGNORE NULLS) OVER w AS direct_irradiance_wm2,
       last_value(wind_speed_mph IGNORE NULLS) OVER w AS wind_speed_mph,
       last_value(wind_direction_deg IGNORE NULLS) OVER w AS wind_direction_deg,
       last_value(wind_speed_100m_mph IGNORE NULLS) OVER w AS wind_speed_100m_mph
FROM ingested
WINDOW w AS (PARTITION BY station_id, date_trunc('month', time) ORDER BY time, file_name, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
