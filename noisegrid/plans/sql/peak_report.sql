-- Day peaks and global peaks, tagged and ordered.
WITH hh AS (
  SELECT station_id, CAST(ts_hour_kst AS DATE) AS d_kst, CAST(hour(ts_hour_kst) AS INTEGER) AS hour_kst, laeq
  FROM noise_level_h
), dp AS (
  SELECT station_id, d_kst, hour_kst, laeq FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, d_kst ORDER BY laeq DESC, hour_kst) AS rn FROM hh
  ) WHERE rn = 1
), gp AS (
  SELECT station_id, d_kst, hour_kst, laeq FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY laeq DESC, d_kst, hour_kst) AS rn FROM hh
  ) WHERE rn = 1
)
SELECT 'day_peak' AS kind, * FROM dp
UNION ALL
SELECT 'global_peak' AS kind, * FROM gp
ORDER BY station_id, kind, d_kst NULLS LAST, hour_kst NULLS LAST
