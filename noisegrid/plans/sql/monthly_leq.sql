-- Unrounded energy mean per station name and UTC month.
SELECT s.name,
       CAST(date_trunc('month', make_timestamp(epoch_us(r.ts_utc))) AS DATE) AS month,
       10 * log10(avg(pow(10, CAST(r.db_level AS DOUBLE) / 10))) AS leq_month
FROM noise_reading r JOIN stations s ON s.station_id = r.station_id
GROUP BY 1, 2
ORDER BY 1, 2
