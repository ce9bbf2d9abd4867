-- Published day/night levels next to those computed from readings.
WITH r AS (
  SELECT station_id, make_timestamp(epoch_us(ts_utc) + 32400000000) AS t,
         pow(10, CAST(db_level AS DOUBLE) / 10) AS e
  FROM noise_reading WHERE db_level IS NOT NULL
), c AS (
  SELECT station_id, CAST(t AS DATE) AS d_kst,
         CAST(round(10 * log10(avg(e) FILTER (WHERE hour(t) BETWEEN 6 AND 20)), 2) AS DECIMAL(6,2)) AS computed_day,
         CAST(round(10 * log10(avg(e) FILTER (WHERE hour(t) NOT BETWEEN 6 AND 20)), 2) AS DECIMAL(6,2)) AS computed_night
  FROM r GROUP BY 1, 2
)
SELECT d.station_id, d.d_kst, d.laeq_day AS stored_day, d.laeq_night AS stored_night, c.computed_day, c.computed_night,
       CAST(d.laeq_day - c.computed_day AS DECIMAL(7,2)) AS diff_day,
       CAST(d.laeq_night - c.computed_night AS DECIMAL(7,2)) AS diff_night
FROM noise_level_d d JOIN c ON c.station_id = d.station_id AND c.d_kst = d.d_kst
