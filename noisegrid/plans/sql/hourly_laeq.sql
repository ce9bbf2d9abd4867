-- Sample count and energy-mean level per station and local (UTC+9) clock hour.
SELECT station_id,
       date_trunc('hour', make_timestamp(epoch_us(ts_utc) + 32400000000)) AS ts_hour_kst,
       CAST(count(*) AS INTEGER) AS n_samples,
       CAST(round(10 * log10(avg(pow(10, CAST(db_level AS DOUBLE) / 10))), 2) AS DECIMAL(6,2)) AS laeq
FROM noise_reading
WHERE db_level IS NOT NULL
GROUP BY 1, 2
