-- (day + night) / 2 of the rounded summary levels, half to even at 1 place.
WITH d AS (SELECT station_id, avg(laeq_day) AS day, avg(laeq_night) AS night FROM noise_level_d GROUP BY 1),
sm AS (
  SELECT s.station_id, CAST(round(d.day, 1) AS DECIMAL(4,1)) AS day, CAST(round(d.night, 1) AS DECIMAL(4,1)) AS night
  FROM stations s LEFT JOIN d ON d.station_id = s.station_id
)
SELECT station_id, CAST(round_even(CAST(day + night AS DECIMAL(6,2)) / 2, 1) AS DECIMAL(4,1)) AS average FROM sm
