-- Unrounded energy mean per station name and true local hour of day.
SELECT s.name,
       CAST(hour(make_timestamp(epoch_us(r.ts_utc) + 32400000000)) AS INTEGER) AS hour_local,
       10 * log10(avg(pow(10, CAST(r.db_level AS DOUBLE) / 10))) AS leq_by_hour
FROM noise_reading r JOIN stations s ON s.station_id = r.station_id
GROUP BY 1, 2
ORDER BY 1, 2
