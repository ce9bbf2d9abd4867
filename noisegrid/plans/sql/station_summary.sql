-- Position and arithmetic-mean published day and night levels per station.
SELECT s.station_id, s.geom.lat AS lat, s.geom.lon AS lon, s.name,
       CAST(round(d.day, 1) AS DECIMAL(4,1)) AS laeq_day, CAST(round(d.night, 1) AS DECIMAL(4,1)) AS laeq_night
FROM stations s LEFT JOIN (
  SELECT station_id, avg(laeq_day) AS day, avg(laeq_night) AS night FROM noise_level_d GROUP BY 1
) d ON d.station_id = s.station_id
ORDER BY s.station_id
