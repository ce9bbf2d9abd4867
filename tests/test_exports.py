"""Per-station reports of a small network made up for the test."""

import csv
import datetime as dt
import io
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote

import pytest

from noisegrid.plans import exports
from noisegrid.sources.tables import SCHEMAS

ODD = 'A/B, "north"'
NAMES = {1: "Main Street", 2: ODD, 3: "Silent+1"}


def utc(*at):
    return dt.datetime(*at, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    """Station 3 has no rows at all; station 9 isn't in the station table."""
    folder = str(tmp_path_factory.mktemp("network"))
    month, hour = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 9)
    rows = {
        "stations": [(i, n, None) for i, n in NAMES.items()],
        "noise_reading": [
            (1, 1, utc(2025, 1, 1, 2), Decimal("61.50"), "", month),
            (2, 1, utc(2025, 1, 1, 1, 0, 0, 250), Decimal("60.00"), None, month),
            (3, 2, utc(2025, 1, 1, 1), Decimal("0.00"), 'say "day",\nor night', month),
            (4, 9, utc(2025, 1, 1, 1), Decimal("50.00"), "day", month)],
        "noise_level_h": [
            (1, hour, 2, Decimal("60.00"), hour, None),
            (1, hour + dt.timedelta(hours=1), None, Decimal("61.00"), hour, None),
            (1, hour + dt.timedelta(days=1), 1, Decimal("59.00"), hour, None)],
        "noise_level_d": [(2, month, Decimal("55.10"), None, hour, None)],
    }
    for name, own in rows.items():
        spark.createDataFrame(own, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_readings_by_station_in_time_order(spark, network):
    got = [tuple(r) for r in exports.export_readings_job(spark, network).collect()]
    month = dt.date(2025, 1, 1)
    assert [r for r in got if r[0] == "Main Street"] == [
        ("Main Street", dt.datetime(2025, 1, 1, 1, 0, 0, 250), Decimal("60.00"), None, month),
        ("Main Street", dt.datetime(2025, 1, 1, 2), Decimal("61.50"), "", month)]
    assert len(got) == 3


def test_peaks_by_station(spark, network):
    got = [tuple(r) for r in exports.export_peaks_job(spark, network).collect()]
    assert got == [("Main Street", dt.date(2025, 1, 1), 10, Decimal("61.00"), "day_peak"),
                   ("Main Street", dt.date(2025, 1, 2), 9, Decimal("59.00"), "day_peak"),
                   ("Main Street", dt.date(2025, 1, 1), 10, Decimal("61.00"), "global_peak")]


COUNTS = {"readings": (2, 1, 0), "hourly": (3, 0, 0), "daily": (0, 1, 0), "peaks": (3, 0, 0)}
EXPECTED = {(report, name): n for report, own in COUNTS.items() for name, n in zip(NAMES.values(), own)}


def test_every_station_has_an_output_of_each_report(spark, network):
    got = {(r.report, r["name"]): r.n_rows for r in exports.report_exports_job(spark, network).collect()}
    assert got == EXPECTED


def test_station_without_rows_keeps_the_columns(spark, network, tmp_path):
    t = exports.Tables(spark, network)
    exports.export(t, "daily", str(tmp_path))
    empty = spark.read.parquet(f"{tmp_path}/daily/name=Silent+1")
    assert empty.columns == ["d_kst", "laeq_day", "laeq_night"] and empty.isEmpty()


def test_csv_files_hold_the_reports(spark, network, tmp_path):
    records = exports.csv_reports(exports.Tables(spark, network), str(tmp_path)).collect()
    assert ("readings", "Main Street", "2025-01-01 01:00:00.000250,60.00,,2025-01-01") in map(tuple, records)
    assert ("readings", "Main Street", '2025-01-01 02:00:00.000000,61.50,"",2025-01-01') in map(tuple, records)
    for (report, name), n in EXPECTED.items():
        folders = [f for f in Path(tmp_path, report).iterdir() if unquote(f.name) == f"name={name}"]
        found = []
        for file in sorted(folders[0].glob("part-*")):
            header, *rows = csv.reader(io.StringIO(file.read_bytes().decode(), newline=""))
            assert header == [c for c in exports.REPORTS[report][0] if c != "name"]
            found += rows
        own = [r.record for r in records if (r.report, r["name"]) == (report, name)]
        assert len(found) == len(own) == n
        assert sorted(found) == sorted(row for r in own for row in csv.reader(io.StringIO(r, newline="")))
        if report == "readings":
            assert found == sorted(found)


def test_workbooks_read_back_equal(spark, network):
    got = {(r.report, r["name"]): (r.n_rows, r.n_read, r.equal) for r in exports.workbook_roundtrip_job(spark, network).collect()}
    assert got == {key: (n, n, True) for key, n in EXPECTED.items()}


def test_sheets_of_a_long_report_keep_its_order(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(exports.xlsx, "MAX_DATA_ROWS", 40)
    report = spark.range(100).selectExpr("'A' name", "99 - id at")
    stations = spark.createDataFrame([("A",)], "name string")
    book = exports.workbooks_of(report, stations, "long", ["at"], str(tmp_path / "rows")).first()
    cells = [(s, int(v)) for s, r, _, v in exports.xlsx.read_cells(bytes(book.content)) if r]
    assert book.n_sheets == 3 and cells == [(f"Sheet{i // 40 + 1}", i) for i in range(100)]


def test_sheets_are_built_in_small_parts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(exports.xlsx, "MAX_DATA_ROWS", 40)
    monkeypatch.setattr(exports, "ROWS_PER_PART", 7)
    report = spark.range(100).selectExpr("'A' name", "99 - id at")
    stations = spark.createDataFrame([("A",)], "name string")
    book = exports.workbooks_of(report, stations, "long", ["at"], str(tmp_path / "rows")).first()
    cells = [(s, r, v) for s, r, _, v in exports.xlsx.read_cells(bytes(book.content))]
    expected = [(f"Sheet{s + 1}", 0, "at") for s in range(3)] + [(f"Sheet{i // 40 + 1}", i % 40 + 1, str(i)) for i in range(100)]
    assert cells == sorted(expected, key=lambda c: c[:2]) and book.n_rows == 100
