-- One row per hour and cell from the newest delivery.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY time, latitude, longitude
                                 ORDER BY ingested_at DESC, source_file DESC) AS rn
    FROM grid_hours) WHERE rn = 1
)
SELECT time, latitude, longitude, source_file, t2m, d2m, u10, v10, u100, v100, tcc, hcc, mcc, lcc, ssrd, fdir, z, ingested_at FROM latest
