"""Batch ingest: outcomes, restart after a stop, and reruns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from noisegrid import storage
from noisegrid.operators import loads, sheets
from noisegrid.plans.ingest import Ingest, Interrupted, write_merged_readings
from noisegrid.sources.tables import SCHEMAS, Tables, read_table

KEY_COLS = ["station_id", "ts_utc", "db_level", "part_of_day", "src_month"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_restart_matches_uninterrupted_run(spark, small_dir):
    whole = Ingest(spark, small_dir, folder=storage.run_folder(spark, "test_ingest_whole"))
    status = {r.file: r.status for r in whole.run().collect()}
    assert set(status.values()) <= {"loaded", "rejected", "skipped"}

    folder = storage.run_folder(spark, "test_ingest_restart")
    for step in ("status", "stations", "readings", "hourly"):
        with pytest.raises(Interrupted):
            Ingest(spark, small_dir, folder=folder).run(stop_after=step)
    resumed = Ingest(spark, small_dir, folder=folder)
    resumed.run()
    assert _rows(resumed.readings(), KEY_COLS) == _rows(whole.readings(), KEY_COLS)
    assert _rows(resumed.stations(), ["station_id", "name"]) == _rows(whole.stations(), ["station_id", "name"])
    hourly_cols = ["station_id", "ts_hour_kst", "n_samples", "laeq"]
    assert _rows(resumed.hourly(), hourly_cols) == _rows(whole.hourly(), hourly_cols)
    daily_cols = ["station_id", "d_kst", "laeq_day", "laeq_night"]
    assert _rows(resumed.daily(), daily_cols) == _rows(whole.daily(), daily_cols)
    keys = resumed.readings().groupBy("station_id", "ts_utc").count().where(F.col("count") > 1)
    assert keys.count() == 0


def _named(spark, folder):
    names = read_table(spark, folder, "stations").select("station_id", "name")
    return _rows(read_table(spark, folder, "noise_reading").join(names, "station_id", "left"), ["name", *KEY_COLS[1:]])


@pytest.mark.parametrize("by_month", [False, True])
def test_merge_moves_a_row_out_of_a_wrong_month_without_leaving_a_copy(spark, tmp_path, by_month):
    at = lambda month: dt.datetime(2025, month, 3, 12, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame(
        [(1, 1, at(2), Decimal("50.00"), "day", dt.date(2024, 7, 1)),  # labelled with a wrong month
         (2, 1, at(3), Decimal("51.00"), "day", dt.date(2025, 3, 1)),
         (3, 1, at(4), Decimal("52.00"), "day", None)], SCHEMAS["noise_reading"])
    batch = spark.createDataFrame([(1, at(2), Decimal("60.00"), "day"), (1, at(5), Decimal("61.00"), "day")],
                                  "station_id long, ts_utc timestamp, db_level decimal(5,2), part_of_day string")
    merged = write_merged_readings(stored, batch, str(tmp_path / "merged"), by_month)
    found = {r.ts_utc.month: (r.db_level, r.src_month) for r in merged.collect()}
    assert merged.count() == 4 and found == {
        2: (Decimal("60.00"), dt.date(2025, 2, 1)), 3: (Decimal("51.00"), dt.date(2025, 3, 1)),
        4: (Decimal("52.00"), None), 5: (Decimal("61.00"), dt.date(2025, 5, 1))}


def _shuffles(df, capsys):
    df.explain()
    return sum("Exchange " in line and "Broadcast" not in line for line in capsys.readouterr().out.splitlines())


def test_parsed_cells_are_shuffled_once(spark, small_dir, capsys):
    tables = Tables(spark, small_dir)
    assert _shuffles(sheets.ParsedSheets(tables.sheet_cells, tables.workbook_files).levels, capsys) == 1


def test_repeated_keys_are_looked_for_once(spark, small_dir, capsys):
    tables = Tables(spark, small_dir)
    assert _shuffles(loads.Loads(tables.sheet_cells, tables.workbook_files).duplicates, capsys) == 0


def test_slots_of_several_workbooks_are_compared_without_multiplying_rows(spark, capsys):
    day = dt.date(2025, 2, 1)
    hours = spark.createDataFrame(
        [("raw/a", "x", day, 1, Decimal("50.00")), ("raw/b", "x", day, 1, Decimal("51.00")), ("raw/c", "x", day, 1, Decimal("50.00")),
         ("raw/a", "x", day, 2, Decimal("52.00")), ("raw/a", "y", day, 1, Decimal("53.00"))],
        "file string, station_name string, date date, hour int, db_level decimal(5,2)")
    found = loads.cross_file_conflicts(hours)
    assert [tuple(r) for r in found.collect()] == [("x", day, 1, 3, "raw/c", Decimal("50.00"), 2)]
    found.explain()
    assert "Expand" not in capsys.readouterr().out
    assert {(r.station_name, r.hour, r.file, r.db_level) for r in loads.winning_hours(hours).collect()} == {
        ("x", 1, "raw/c", Decimal("50.00")), ("x", 2, "raw/a", Decimal("52.00")), ("y", 1, "raw/a", Decimal("53.00"))}


def test_each_result_reads_only_its_columns_of_the_parsed_levels(spark, small_dir, capsys):
    tables = Tables(spark, small_dir)
    loads.Loads(tables.sheet_cells, tables.workbook_files).parsed.hours.select("hour").explain()
    scan = [line for line in capsys.readouterr().out.splitlines() if "FileScan parquet" in line]
    assert len(scan) == 1 and "day_col" not in scan[0]
