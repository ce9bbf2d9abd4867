-- Stored hourly levels split into local date and clock hour.
SELECT station_id, CAST(ts_hour_kst AS DATE) AS d_kst, CAST(hour(ts_hour_kst) AS INTEGER) AS hour_kst, laeq
FROM noise_level_h
