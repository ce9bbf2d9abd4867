-- Energy-mean day (local hours 6..20) and night level per station name.
SELECT s.name,
       CASE WHEN hour(make_timestamp(epoch_us(r.ts_utc) + 32400000000)) BETWEEN 6 AND 20
            THEN 'day' ELSE 'night' END AS part,
       count(*) AS n_readings,
       10 * log10(avg(pow(10, CAST(r.db_level AS DOUBLE) / 10))) AS leq
FROM noise_reading r JOIN stations s ON s.station_id = r.station_id
GROUP BY 1, 2
