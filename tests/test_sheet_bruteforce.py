"""The Spark sheet parser against a plain-Python reading of the same rules,
on the stored cell table with all its irregular sheets."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import numpy as np
import pytest

from conftest import data_dir
from noisegrid.plans import landing

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
DATE = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?|[0-9]{4}\.[0-9]{2}\.[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})$")


def _level(v):
    if v is None:
        return None
    t = v.replace(",", ".").strip()
    if not PLAIN.match(t):
        return None
    return Decimal(f"{np.round(float(t), 2):.2f}")


def _date(v):
    if v is None:
        return None
    t = v.strip()
    if not DATE.match(t):
        return None
    try:
        return dt.date(int(t[0:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None


def _name(sheet):
    return sheet.replace("(시간별)", "").strip()


def brute_force(tables_dir):
    con = duckdb.connect()
    files = con.execute(f"SELECT path, file_name FROM read_parquet('{tables_dir}/workbook_files.parquet')").fetchall()
    kept = {p for p, n in files if re.search(r"(^|/)raw/[^/]+$", p) and n.endswith(".xlsx") and not n.startswith("~$")}
    sheets = defaultdict(dict)
    for f, s, r, c, v in con.execute(
            f"SELECT file, sheet, row_idx, col_idx, value FROM read_parquet('{tables_dir}/sheet_cells.parquet')").fetchall():
        if f in kept:
            sheets[(f, s)][(r, c)] = v
    hours, dn = Counter(), Counter()
    for (f, s), grid in sheets.items():
        header = min((r for (r, c), v in grid.items() if r < 30 and v is not None and "측정일" in v), default=None)
        if header is None:
            continue
        head = {c: v for (r, c), v in grid.items() if r == header}
        date_col = min((c for c, v in head.items() if v is not None and ("측정" in v or "시간" in v)), default=0)
        hour_of = {}
        for c, v in head.items():
            if c != date_col and v is not None and PLAIN.match(v.strip()):
                h = int(np.rint(float(v.strip())))
                if 1 <= h <= 24:
                    hour_of[c] = h
        day = next((c for cand in ["낮", "day", "Day", "DAY"] for c, v in sorted(head.items()) if v == cand), None)
        night = next((c for cand in ["밤", "night", "Night", "NIGHT"] for c, v in sorted(head.items()) if v == cand), None)
        rows = {r for (r, c) in grid if r > header}
        for r in rows:
            d = _date(grid.get((r, date_col)))
            if d is None:
                continue
            for c, h in hour_of.items():
                lv = _level(grid.get((r, c)))
                if lv is not None:
                    hours[(f, _name(s), d, h, lv)] += 1
            if day is not None and night is not None:
                a, b = _level(grid.get((r, day))), _level(grid.get((r, night)))
                if a is not None and b is not None:
                    dn[(f, _name(s), d, a, b)] += 1
    return hours, dn


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_parser_matches_brute_force(spark, scale):
    d = data_dir(scale)
    want_hours, want_dn = brute_force(d)
    got_hours = Counter(tuple(r) for r in landing.sheet_long_hours_job(spark, d).collect())
    got_dn = Counter(tuple(r) for r in landing.sheet_day_night_job(spark, d).collect())
    assert got_hours == want_hours
    assert got_dn == want_dn
