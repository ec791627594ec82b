-- Longest series of hours with less than 7 mph of wind and 100 W/m2 of sun, per station.
WITH latest AS (
  SELECT time, latitude, longitude, u100, v100,
         CASE WHEN isnan(ssrd) THEN NULL ELSE CAST(trunc(ssrd / 3600) AS INTEGER) END AS sun
  FROM grid_hours
  QUALIFY row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY ingested_at DESC, source_file DESC) = 1
), filled AS (
  SELECT time,
         '+' || printf(CASE WHEN latitude < 0 THEN '%06.2f' ELSE '%05.2f' END, latitude)
             || printf(CASE WHEN longitude < 0 THEN '%07.2f' ELSE '%06.2f' END, longitude) || '/' AS station_id,
         CASE WHEN NOT isnan(u100) AND NOT isnan(v100) THEN trunc(sqrt(u100 * u100 + v100 * v100) * 2.23694) END AS wind,
         last_value(sun IGNORE NULLS) OVER (PARTITION BY latitude, longitude, date_trunc('month', time) ORDER BY time
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sun
  FROM latest
), low AS (
  SELECT station_id, time, lag(time) OVER (PARTITION BY station_id ORDER BY time) AS before
  FROM filled WHERE wind < 7 AND sun < 100
), numbered AS (
  SELECT station_id, time, count(*) FILTER (WHERE before IS NULL OR time <> before + INTERVAL 1 HOUR)
                             OVER (PARTITION BY station_id ORDER BY time) AS spell
  FROM low
)
SELECT station_id, min(time) AS first_time, max(time) AS last_time, count(*) AS hours
FROM numbered GROUP BY station_id, spell
