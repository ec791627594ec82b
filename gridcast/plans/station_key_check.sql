-- Stored keys that differ from the key derived from the coordinates.
SELECT station_row, who_am_i, station_id,
       CASE WHEN regexp_full_match(who_am_i, '[+-]?[0-9]+(\.[0-9]+)?_[+-]?[0-9]+(\.[0-9]+)?') THEN 'lon_lat'
            WHEN regexp_full_match(who_am_i, '\+.*/') THEN 'key' ELSE 'other' END AS form
FROM (SELECT station_row, who_am_i, '+' || CASE WHEN latitude < 0 THEN printf('%06.2f', latitude) ELSE printf('%05.2f', latitude) END || CASE WHEN longitude < 0 THEN printf('%07.2f', longitude) ELSE printf('%06.2f', longitude) END || '/' AS station_id FROM stations)
WHERE who_am_i IS NOT NULL AND who_am_i <> station_id
