-- Readings, distinct local hours and first/last instant per station and local date.
WITH r AS (SELECT station_id, ts_utc, make_timestamp(epoch_us(ts_utc) + 32400000000) AS t FROM noise_reading)
SELECT station_id, CAST(t AS DATE) AS d_kst, count(*) AS n_readings,
       CAST(count(DISTINCT hour(t)) AS INTEGER) AS n_hours, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
FROM r GROUP BY 1, 2
