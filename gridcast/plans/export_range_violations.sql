-- Converted values whose byte leaves 0..255.
WITH obs AS (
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
), u AS (SELECT time, station_id, unnest([{'measure': 'temp_f', 'value': temp_f, 'b': coalesce(temp_f + 115, 255)}, {'measure': 'dew_point_f', 'value': dew_point_f, 'b': coalesce(dew_point_f + 115, 255)}, {'measure': 'wind_speed_mph', 'value': wind_speed_mph, 'b': coalesce(wind_speed_mph, 255)}, {'measure': 'wind_direction_deg', 'value': wind_direction_deg, 'b': coalesce(CAST(trunc((wind_direction_deg) / 5) AS INTEGER), 255)}, {'measure': 'cloud_cover_pct', 'value': cloud_cover_pct, 'b': coalesce(cloud_cover_pct, 255)}, {'measure': 'wind_speed_100m_mph', 'value': wind_speed_100m_mph, 'b': coalesce(wind_speed_100m_mph, 255)}, {'measure': 'global_irradiance_wm2', 'value': global_irradiance_wm2, 'b': coalesce(CAST(trunc((global_irradiance_wm2) / 5) AS INTEGER), 255)}, {'measure': 'direct_irradiance_wm2', 'value': direct_irradiance_wm2, 'b': coalesce(CAST(trunc((direct_irradiance_wm2) / 5) AS INTEGER), 255)}]) AS v FROM obs)
SELECT CAST(date_trunc('month', time) AS DATE) AS period, time, station_id, v.measure AS measure, v.value AS value
FROM u WHERE v.b < 0 OR v.b > 255
