-- What the monthly binary files give back: every listed station of a month at every hour of it, at the resolution of a byte.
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
), obs AS (
SELECT strftime(time, '%Y%m') AS stem, * FROM (
SELECT time, station_id, dew_point_f, temp_f,
       last_value(global_raw IGNORE NULLS) OVER w AS global_irradiance_wm2,
       cloud_cover_pct,
       last_value(direct_raw IGNORE NULLS) OVER w AS direct_irradiance_wm2,
       wind_speed_mph, wind_direction_deg, wind_speed_100m_mph
FROM converted
WINDOW w AS (PARTITION BY latitude, longitude, date_trunc('month', time) ORDER BY time
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
), station_table AS (
  SELECT station_id, station_row, latitude, longitude, elevation_m, region, country2 FROM (
    SELECT '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' AS station_id, station_row, latitude, longitude,
           CAST(trunc(elevation_m) AS INTEGER) AS elevation_m,
           coalesce(region, '') AS region, coalesce(country2, '') AS country2,
           row_number() OVER (PARTITION BY '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' ORDER BY station_row) AS rn
    FROM stations) WHERE rn = 1
), listed AS (
  SELECT obs.* FROM obs SEMI JOIN station_table USING (station_id)
), steps AS (
  SELECT stem, time, time - lag(time) OVER (PARTITION BY stem ORDER BY time) AS step FROM (SELECT DISTINCT stem, time FROM obs)
), failed AS (
  SELECT stem FROM listed WHERE dew_point_f + 115 NOT BETWEEN 0 AND 255 OR temp_f + 115 NOT BETWEEN 0 AND 255 OR trunc(global_irradiance_wm2 / 5.0) NOT BETWEEN 0 AND 255 OR cloud_cover_pct NOT BETWEEN 0 AND 255 OR trunc(direct_irradiance_wm2 / 5.0) NOT BETWEEN 0 AND 255 OR wind_speed_mph NOT BETWEEN 0 AND 255 OR trunc(wind_direction_deg / 5.0) NOT BETWEEN 0 AND 255 OR wind_speed_100m_mph NOT BETWEEN 0 AND 255
  UNION SELECT stem FROM listed GROUP BY stem, time, station_id HAVING count(*) > 1
  UNION SELECT stem FROM steps WHERE step <> INTERVAL 1 HOUR
)
SELECT t.stem, t.time, s.station_id, s.latitude, s.longitude,
       CAST(CASE WHEN dew_point_f + 115 <> 255 THEN dew_point_f END AS INTEGER) AS dew_point_f,
       CAST(CASE WHEN temp_f + 115 <> 255 THEN temp_f END AS INTEGER) AS temp_f,
       CAST(CASE WHEN trunc(global_irradiance_wm2 / 5.0) <> 255 THEN trunc(global_irradiance_wm2 / 5.0) * 5 END AS INTEGER) AS global_irradiance_wm2,
       CAST(CASE WHEN cloud_cover_pct <> 255 THEN cloud_cover_pct END AS INTEGER) AS cloud_cover_pct,
       CAST(CASE WHEN trunc(direct_irradiance_wm2 / 5.0) <> 255 THEN trunc(direct_irradiance_wm2 / 5.0) * 5 END AS INTEGER) AS direct_irradiance_wm2,
       CAST(CASE WHEN wind_speed_mph <> 255 THEN wind_speed_mph END AS INTEGER) AS wind_speed_mph,
       CAST(CASE WHEN trunc(wind_direction_deg / 5.0) <> 255 THEN trunc(wind_direction_deg / 5.0) * 5 END AS INTEGER) AS wind_direction_deg,
       CAST(CASE WHEN wind_speed_100m_mph <> 255 THEN wind_speed_100m_mph END AS INTEGER) AS wind_speed_100m_mph
FROM steps t JOIN (SELECT DISTINCT stem, station_id FROM listed) i ON i.stem = t.stem
JOIN station_table s ON s.station_id = i.station_id
LEFT JOIN listed o ON o.stem = t.stem AND o.time = t.time AND o.station_id = i.station_id
WHERE t.stem NOT IN (SELECT stem FROM failed)
