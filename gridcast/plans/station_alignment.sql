-- Unknown, repeated and missing station rows per observation file.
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
), station_table AS (
  SELECT station_id, station_row, latitude, longitude, elevation_m, region, country2 FROM (
    SELECT '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' AS station_id, station_row, latitude, longitude,
           CAST(trunc(elevation_m) AS INTEGER) AS elevation_m,
           coalesce(region, '') AS region, coalesce(country2, '') AS country2,
           row_number() OVER (PARTITION BY '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' ORDER BY station_row) AS rn
    FROM stations) WHERE rn = 1
),
f AS (SELECT i.*, s.station_id IS NOT NULL AS listed FROM ingested i LEFT JOIN (SELECT DISTINCT station_id FROM station_table) s USING (station_id)),
pairs AS (SELECT file_name, time, station_id, count(*) AS n FROM f WHERE listed GROUP BY ALL),
pp AS (SELECT file_name, sum(n - 1) AS repeated_rows, count(*) AS present, count(DISTINCT station_id) AS stations FROM pairs GROUP BY file_name),
pf AS (SELECT file_name, count(*) FILTER (WHERE NOT listed) AS unknown_rows, count(DISTINCT time) AS times FROM f GROUP BY file_name)
SELECT file_name, unknown_rows, CAST(coalesce(repeated_rows, 0) AS BIGINT) AS repeated_rows,
       times * coalesce(stations, 0) - coalesce(present, 0) AS missing_pairs, times, coalesce(stations, 0) AS stations
FROM pf LEFT JOIN pp USING (file_name)
