-- Stored hourly rows that disagree with a recomputation from readings.
WITH f AS (
  SELECT station_id, date_trunc('hour', make_timestamp(epoch_us(ts_utc) + 32400000000)) AS ts_hour_kst,
         CAST(count(*) AS INTEGER) AS fresh_n,
         10 * log10(avg(pow(10, CAST(db_level AS DOUBLE) / 10))) AS exact
  FROM noise_reading WHERE db_level IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT coalesce(h.station_id, f.station_id) AS station_id, coalesce(h.ts_hour_kst, f.ts_hour_kst) AS ts_hour_kst,
         h.laeq AS stored_laeq, CAST(round(f.exact, 2) AS DECIMAL(6,2)) AS fresh_laeq,
         h.n_samples AS stored_n, f.fresh_n, f.exact, h.station_id IS NOT NULL AS is_stored
  FROM noise_level_h h FULL OUTER JOIN f ON h.station_id = f.station_id AND h.ts_hour_kst = f.ts_hour_kst
)
SELECT station_id, ts_hour_kst,
       CASE WHEN NOT is_stored THEN 'missing' WHEN exact IS NULL THEN 'orphan' ELSE 'differs' END AS status,
       stored_laeq, fresh_laeq, stored_n, fresh_n
FROM j
WHERE NOT is_stored OR exact IS NULL
   OR abs(CAST(stored_laeq AS DOUBLE) - exact) > 0.005 + 1e-9
   OR (stored_n IS NOT NULL AND stored_n <> fresh_n)
