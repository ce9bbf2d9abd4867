-- Every station with its daily rows, or one row of NULLs when it has none.
SELECT s.station_id, s.name, d.d_kst, d.laeq_day, d.laeq_night
FROM stations s LEFT JOIN noise_level_d d ON d.station_id = s.station_id
