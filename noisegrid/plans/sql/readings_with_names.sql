-- Readings labelled with the names of known stations.
SELECT r.reading_id, s.name, r.ts_utc, r.db_level
FROM noise_reading r JOIN stations s ON s.station_id = r.station_id
