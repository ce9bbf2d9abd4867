-- Readings of the first quarter of 2025 by UTC time: start kept, end excluded.
SELECT reading_id, station_id, ts_utc, db_level, part_of_day, src_month
FROM noise_reading
WHERE epoch_us(ts_utc) >= epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00')
  AND epoch_us(ts_utc) <  epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00')
