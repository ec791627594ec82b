-- Per-station observation rows of every run and scheduled lead.
WITH selected AS (
  SELECT * FROM forecast_fields
  WHERE step_type = 'instant'
    AND ((type_of_level = 'heightAboveGround' AND (variable, level) IN (('t2m', 2), ('d2m', 2), ('u10', 10), ('v10', 10), ('u100', 100), ('v100', 100)))
         OR (type_of_level = 'atmosphere' AND variable = 'tcc'))
    AND lead_hours BETWEEN 0 AND 384 AND (lead_hours <= 120 OR lead_hours % 3 = 0)
), newest AS (
  SELECT * FROM selected QUALIFY row_number() OVER (
    PARTITION BY run_time, lead_hours, latitude, longitude, variable ORDER BY ingested_at DESC, value DESC NULLS LAST) = 1
), assembled AS (
  SELECT run_time, lead_hours, max(valid_time) FILTER (WHERE variable = 't2m') AS valid_time, latitude, longitude,
         max(value) FILTER (WHERE variable = 't2m') AS t2m,
         max(value) FILTER (WHERE variable = 'd2m') AS d2m,
         max(value) FILTER (WHERE variable = 'u10') AS u10,
         max(value) FILTER (WHERE variable = 'v10') AS v10,
         max(value) FILTER (WHERE variable = 'u100') AS u100,
         max(value) FILTER (WHERE variable = 'v100') AS v100,
         max(value) FILTER (WHERE variable = 'tcc') AS tcc
  FROM newest GROUP BY run_time, lead_hours, latitude, longitude
  HAVING count(*) FILTER (WHERE variable = 't2m') > 0
), fobs AS (
  SELECT run_time, valid_time AS time,
         '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN CASE WHEN longitude >= 180 THEN longitude - 360 ELSE longitude END < 0 THEN printf('%07.2f', CASE WHEN longitude >= 180 THEN longitude - 360 ELSE longitude END) ELSE printf('%06.2f', CASE WHEN longitude >= 180 THEN longitude - 360 ELSE longitude END) END || '/' AS station_id,
         CAST(round_even((CASE WHEN CAST(d2m AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d2m END - 273.15) * 9 / 5 + 32, 0) AS INTEGER) AS dew_point_f,
         CAST(round_even((CASE WHEN CAST(t2m AS VARCHAR) ILIKE '%nan' THEN NULL ELSE t2m END - 273.15) * 9 / 5 + 32, 0) AS INTEGER) AS temp_f,
         CAST(NULL AS INTEGER) AS global_irradiance_wm2,
         CAST(trunc(CASE WHEN CAST(tcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tcc END) AS INTEGER) AS cloud_cover_pct,
         CAST(NULL AS INTEGER) AS direct_irradiance_wm2,
         CAST(round_even(sqrt(CASE WHEN CAST(u10 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u10 END * CASE WHEN CAST(u10 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u10 END + CASE WHEN CAST(v10 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE v10 END * CASE WHEN CAST(v10 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE v10 END) * 2.23694, 0) AS INTEGER) AS wind_speed_mph,
         CAST(round_even(atan2(CASE WHEN CAST(u10 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u10 END, CASE WHEN CAST(v10 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE v10 END) * 180 / pi() + 180, 0) AS INTEGER) AS wind_direction_deg,
         CAST(trunc(sqrt(CASE WHEN CAST(u100 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u100 END * CASE WHEN CAST(u100 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u100 END + CASE WHEN CAST(v100 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE v100 END * CASE WHEN CAST(v100 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE v100 END) * 2.23694) AS INTEGER) AS wind_speed_100m_mph
  FROM assembled
)
SELECT * FROM fobs
