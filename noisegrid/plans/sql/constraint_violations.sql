-- Rows breaking each schema rule, per table and rule (0 included).
WITH st AS (SELECT * FROM stations),
ids AS (SELECT DISTINCT station_id FROM stations),
r AS (SELECT *, count(*) OVER (PARTITION BY station_id, ts_utc) AS k FROM noise_reading),
h AS (SELECT *, count(*) OVER (PARTITION BY station_id, ts_hour_kst) AS k FROM noise_level_h),
d AS (SELECT *, count(*) OVER (PARTITION BY station_id, d_kst) AS k FROM noise_level_d),
s AS (SELECT *, count(*) OVER (PARTITION BY station_id) AS k, count(*) OVER (PARTITION BY name) AS kn FROM st)
SELECT 'stations' AS table_name, 'id_unique' AS rule, count(*) FILTER (WHERE k > 1) AS n_rows FROM s
UNION ALL SELECT 'stations', 'name_not_null', count(*) FILTER (WHERE name IS NULL) FROM s
UNION ALL SELECT 'stations', 'name_unique', count(*) FILTER (WHERE name IS NOT NULL AND kn > 1) FROM s
UNION ALL SELECT 'stations', 'geom_not_null', count(*) FILTER (WHERE geom IS NULL) FROM s
UNION ALL SELECT 'noise_reading', 'key_unique', count(*) FILTER (WHERE k > 1) FROM r
UNION ALL SELECT 'noise_reading', 'station_exists', count(*) FILTER (WHERE station_id NOT IN (SELECT station_id FROM ids)) FROM r
UNION ALL SELECT 'noise_reading', 'part_of_day_domain', count(*) FILTER (WHERE part_of_day IS NOT NULL AND part_of_day NOT IN ('day', 'night')) FROM r
UNION ALL SELECT 'noise_reading', 'src_month_matches', count(*) FILTER (WHERE src_month <> CAST(date_trunc('month', make_timestamp(epoch_us(ts_utc))) AS DATE)) FROM r
UNION ALL SELECT 'noise_level_h', 'key_unique', count(*) FILTER (WHERE k > 1) FROM h
UNION ALL SELECT 'noise_level_h', 'station_exists', count(*) FILTER (WHERE station_id NOT IN (SELECT station_id FROM ids)) FROM h
UNION ALL SELECT 'noise_level_h', 'laeq_not_null', count(*) FILTER (WHERE laeq IS NULL) FROM h
UNION ALL SELECT 'noise_level_d', 'key_unique', count(*) FILTER (WHERE k > 1) FROM d
UNION ALL SELECT 'noise_level_d', 'station_exists', count(*) FILTER (WHERE station_id NOT IN (SELECT station_id FROM ids)) FROM d
