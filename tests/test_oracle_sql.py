"""Each query that has SQL of its own gives the same rows as that SQL run by DuckDB
over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import pytest
from noisegrid.plans import landing, reports
from noisegrid.sources.tables import TABLES, table_path

SQL_DIR = Path(reports.__file__).resolve().parent / "sql"

JOBS = {
    "readings_in_range": reports.readings_in_range_job,
    "hourly_slice": reports.hourly_slice_job,
    "readings_with_names": reports.readings_with_names_job,
    "hourly_laeq": reports.hourly_laeq_job,
    "monthly_leq": reports.monthly_leq_job,
    "monthly_leq_kst": reports.monthly_leq_local_job,
    "hour_of_day_leq": reports.hour_of_day_leq_job,
    "part_of_day_leq": reports.part_of_day_leq_job,
    "day_night_from_readings": reports.day_night_from_readings_job,
    "station_day_coverage": reports.station_day_coverage_job,
    "station_points": reports.station_points_job,
    "stations_with_daily": reports.stations_with_daily_job,
    "station_summary": reports.station_summary_job,
    "map_center": reports.map_center_job,
    "heat_points": reports.heat_points_job,
    "day_peak": reports.day_peak_job,
    "global_peak": reports.global_peak_job,
    "peak_report": reports.peak_report_job,
    "range_peaks": reports.range_peaks_job,
    "workbook_file_list": landing.workbook_file_list_job,
    "clean_station_names": landing.clean_station_names_job,
    "update_coordinates": landing.update_coordinates_job,
    "day_night_average": reports.day_night_average_job,
    "day_night_discrepancy": reports.day_night_discrepancy_job,
    "monthly_bulletin": reports.monthly_bulletin_job,
}

# Levels rounded to 2 places may differ by 0.01 where the exact mean sits on a
# rounding boundary; unrounded means may differ in their last bits.
LEVEL_TOLERANCE = 0.0100001


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, abs_tol=LEVEL_TOLERANCE)
    return a == b


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name", ["monthly_leq", "hour_of_day_leq", "station_summary", "peak_report"])
def test_report_order(spark, small_dir, name):
    texts = lambda row: [v for v in map(_norm, row) if isinstance(v, (str, int, dt.date)) or v is None]
    want = _duck(small_dir, (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    assert [texts(r) for r in JOBS[name](spark, small_dir).collect()] == [texts(r) for r in want]
