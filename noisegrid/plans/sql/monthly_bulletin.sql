-- Completeness, levels, loudest hour and loud nights per station and local month.
WITH r AS (
  SELECT station_id, make_timestamp(epoch_us(ts_utc) + 32400000000) AS t,
         pow(10, CAST(db_level AS DOUBLE) / 10) AS e
  FROM noise_reading
), hours AS (
  SELECT station_id, date_trunc('hour', t) AS h, round(10 * log10(avg(e)), 2) AS laeq
  FROM r GROUP BY 1, 2
), loudest AS (
  SELECT station_id, CAST(date_trunc('month', h) AS DATE) AS month, h, laeq, count(*) OVER m AS n_hours,
         row_number() OVER (m ORDER BY laeq DESC NULLS LAST, h) AS place
  FROM hours WINDOW m AS (PARTITION BY station_id, date_trunc('month', h))
), nights AS (
  SELECT station_id, CAST(t AS DATE) AS d, round(10 * log10(avg(e)), 2) AS laeq
  FROM r WHERE hour(t) NOT BETWEEN 6 AND 20 GROUP BY 1, 2
), over_limit AS (
  SELECT station_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) FILTER (WHERE laeq > 60) AS n
  FROM nights GROUP BY 1, 2
), months AS (
  SELECT station_id, CAST(date_trunc('month', t) AS DATE) AS month, 10 * log10(avg(e)) AS leq,
         10 * log10(avg(e) FILTER (WHERE hour(t) BETWEEN 6 AND 20)) AS leq_day,
         10 * log10(avg(e) FILTER (WHERE hour(t) NOT BETWEEN 6 AND 20)) AS leq_night
  FROM r GROUP BY 1, 2
)
SELECT m.station_id, s.name, m.month, CAST(l.n_hours AS INTEGER) AS n_hours,
       CAST(day(last_day(m.month)) * 24 - l.n_hours AS INTEGER) AS missing_hours,
       m.leq, m.leq_day, m.leq_night, CASE WHEN l.laeq IS NOT NULL THEN l.h END AS loudest_hour,
       CAST(l.laeq AS DECIMAL(6,2)) AS loudest_laeq, CAST(coalesce(o.n, 0) AS INTEGER) AS nights_over,
       m.leq - b.leq AS change
FROM months m
JOIN stations s ON s.station_id = m.station_id
JOIN loudest l ON l.station_id = m.station_id AND l.month = m.month AND l.place = 1
LEFT JOIN over_limit o ON o.station_id = m.station_id AND o.month = m.month
LEFT JOIN months b ON b.station_id = m.station_id AND b.month = m.month - INTERVAL 1 YEAR
