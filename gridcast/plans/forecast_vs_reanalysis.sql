-- Forecast skill per lead hour and measure against the reanalysis at the same hour and station.
WITH f AS (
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
), r AS (
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY time, latitude, longitude
                                 ORDER BY ingested_at DESC, source_file DESC) AS rn
    FROM grid_hours) WHERE rn = 1
), clean AS (
  SELECT time, latitude, longitude,
         CASE WHEN CAST(t2m AS VARCHAR) ILIKE '%nan' THEN NULL ELSE t2m END AS t2m, CASE WHEN CAST(d2m AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d2m END AS d2m,
         CASE WHEN CAST(u10 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u10 END AS u10, CASE WHEN CAST(v10 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE v10 END AS v10,
         CASE WHEN CAST(u100 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE u100 END AS u100, CASE WHEN CAST(v100 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE v100 END AS v100,
         coalesce(CASE WHEN CAST(tcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE tcc END,
                  (CASE WHEN CAST(hcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE hcc END + CASE WHEN CAST(mcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE mcc END + CASE WHEN CAST(lcc AS VARCHAR) ILIKE '%nan' THEN NULL ELSE lcc END) / 3) AS tcc,
         CASE WHEN CAST(ssrd AS VARCHAR) ILIKE '%nan' THEN NULL ELSE ssrd END AS ssrd, CASE WHEN CAST(fdir AS VARCHAR) ILIKE '%nan' THEN NULL ELSE fdir END AS fdir
  FROM latest
), converted AS (
  SELECT time, latitude, longitude,
         '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END
             || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END
             || '/' AS station_id,
         CAST(round_even((d2m - 273.15) * 9 / 5 + 32, 0) AS INTEGER) AS dew_point_f,
         CAST(round_even((t2m - 273.15) * 9 / 5 + 32, 0) AS INTEGER) AS temp_f,
         CAST(trunc(ssrd / 3600) AS INTEGER) AS global_raw,
         CAST(round_even(tcc * 100, 0) AS INTEGER) AS cloud_cover_pct,
         CAST(trunc(fdir / 3600) AS INTEGER) AS direct_raw,
         CAST(round_even(sqrt(u10 * u10 + v10 * v10) * 2.23694, 0) AS INTEGER) AS wind_speed_mph,
         CAST(round_even(atan2(u10, v10) * 180 / pi() + 180, 0) AS INTEGER) AS wind_direction_deg,
         CAST(trunc(sqrt(u100 * u100 + v100 * v100) * 2.23694) AS INTEGER) AS wind_speed_100m_mph
  FROM clean
)
SELECT time, station_id, dew_point_f, temp_f,
       last_value(global_raw IGNORE NULLS) OVER w AS global_irradiance_wm2,
       cloud_cover_pct,
       last_value(direct_raw IGNORE NULLS) OVER w AS direct_irradiance_wm2,
       wind_speed_mph, wind_direction_deg, wind_speed_100m_mph
FROM converted
WINDOW w AS (PARTITION BY latitude, longitude, date_trunc('month', time) ORDER BY time
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pairs AS (
  SELECT CAST((epoch(f.time) - epoch(f.run_time)) / 3600 AS INTEGER) AS lead_hours, m.measure,
         CAST(m.fv AS DOUBLE) - CAST(m.rv AS DOUBLE) AS d
  FROM f JOIN r USING (time, station_id),
  LATERAL (VALUES ('temp_f', f.temp_f, r.temp_f), ('dew_point_f', f.dew_point_f, r.dew_point_f),
                  ('wind_speed_mph', f.wind_speed_mph, r.wind_speed_mph),
                  ('wind_speed_100m_mph', f.wind_speed_100m_mph, r.wind_speed_100m_mph),
                  ('cloud_cover_pct', f.cloud_cover_pct, r.cloud_cover_pct)) AS m(measure, fv, rv)
)
SELECT lead_hours, measure, count(d) AS pairs, avg(d) AS bias, avg(abs(d)) AS mae
FROM pairs GROUP BY lead_hours, measure HAVING count(d) > 0
