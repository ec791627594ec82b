-- Layout, blank times, bad values and size of each observation file.
SELECT file_name, count(*) AS lines, count(row_index) > 0 AS sparse,
       CAST(sum(CAST(trim(utc_iso) = '' AS INTEGER)) AS BIGINT) AS blank_times,
       CAST(sum(CAST(coalesce(trim(dew_point_f) = '', false) AS INTEGER) + CAST(coalesce(trim(temp_f) = '', false) AS INTEGER) + CAST(coalesce(trim(ghi_wm2) = '', false) AS INTEGER) + CAST(coalesce(trim(cloud_pct) = '', false) AS INTEGER) + CAST(coalesce(trim(dni_wm2) = '', false) AS INTEGER) + CAST(coalesce(trim(wind_mph) = '', false) AS INTEGER) + CAST(coalesce(trim(wind_dir_deg) = '', false) AS INTEGER) + CAST(coalesce(trim(wind100_mph) = '', false) AS INTEGER)) AS BIGINT) AS blank_values,
       CAST(sum(CAST(coalesce(trim(dew_point_f) <> '' AND NOT regexp_full_match(trim(dew_point_f), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS INTEGER) + CAST(coalesce(trim(temp_f) <> '' AND NOT regexp_full_match(trim(temp_f), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS INTEGER) + CAST(coalesce(trim(ghi_wm2) <> '' AND NOT regexp_full_match(trim(ghi_wm2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS INTEGER) + CAST(coalesce(trim(cloud_pct) <> '' AND NOT regexp_full_match(trim(cloud_pct), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS INTEGER) + CAST(coalesce(trim(dni_wm2) <> '' AND NOT regexp_full_match(trim(dni_wm2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS INTEGER) + CAST(coalesce(trim(wind_mph) <> '' AND NOT regexp_full_match(trim(wind_mph), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS INTEGER) + CAST(coalesce(trim(wind_dir_deg) <> '' AND NOT regexp_full_match(trim(wind_dir_deg), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS INTEGER) + CAST(coalesce(trim(wind100_mph) <> '' AND NOT regexp_full_match(trim(wind100_mph), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS INTEGER)) AS BIGINT) AS bad_values,
       CAST(sum(CAST(coalesce(regexp_full_match(trim(dew_point_f), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND contains(trim(dew_point_f), '.'), false) AS INTEGER) + CAST(coalesce(regexp_full_match(trim(temp_f), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND contains(trim(temp_f), '.'), false) AS INTEGER) + CAST(coalesce(regexp_full_match(trim(ghi_wm2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND contains(trim(ghi_wm2), '.'), false) AS INTEGER) + CAST(coalesce(regexp_full_match(trim(cloud_pct), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND contains(trim(cloud_pct), '.'), false) AS INTEGER) + CAST(coalesce(regexp_full_match(trim(dni_wm2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND contains(trim(dni_wm2), '.'), false) AS INTEGER) + CAST(coalesce(regexp_full_match(trim(wind_mph), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND contains(trim(wind_mph), '.'), false) AS INTEGER) + CAST(coalesce(regexp_full_match(trim(wind_dir_deg), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND contains(trim(wind_dir_deg), '.'), false) AS INTEGER) + CAST(coalesce(regexp_full_match(trim(wind100_mph), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND contains(trim(wind100_mph), '.'), false) AS INTEGER)) AS BIGINT) AS decimal_values,
       count(DISTINCT who_am_i) AS stations, min(line_no) AS first_line, max(line_no) AS last_line
FROM obs_lines GROUP BY file_name
