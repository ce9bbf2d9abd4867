-- Day and night equivalent levels per station and local date, from readings.
WITH r AS (
  SELECT station_id, make_timestamp(epoch_us(ts_utc) + 32400000000) AS t,
         pow(10, CAST(db_level AS DOUBLE) / 10) AS e
  FROM noise_reading WHERE db_level IS NOT NULL
)
SELECT station_id, CAST(t AS DATE) AS d_kst,
       CAST(round(10 * log10(avg(e) FILTER (WHERE hour(t) BETWEEN 6 AND 20)), 2) AS DECIMAL(6,2)) AS laeq_day,
       CAST(round(10 * log10(avg(e) FILTER (WHERE hour(t) NOT BETWEEN 6 AND 20)), 2) AS DECIMAL(6,2)) AS laeq_night
FROM r GROUP BY 1, 2
