"""Hand-built inputs with results worked out by hand: a messy sheet, slot
boundaries, level arithmetic, peak ties and keyed merges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from noisegrid.functions import levels as L
from noisegrid.functions import timeslots as TS
from noisegrid.operators import loads as LD
from noisegrid.operators import rollups as R
from noisegrid.operators import sheets as SH
from noisegrid.operators import stations as ST
from noisegrid.sources.tables import SCHEMAS

# A sheet laid out the way publishers send them (values made up for the test).
GRID = [
    [(0, "측정월 : 2025년 2월")],
    [],
    [(0, "측정일\\시간"), (1, "1"), (2, "2.0"), (3, "7"), (4, "22"), (5, "24"), (6, "25"), (7, "낮"), (8, "밤")],
    [(0, "2025-02-01"), (1, "60.0"), (2, "61,5"), (3, "70.126"), (4, "66"), (5, "-"), (6, "99"), (7, "68.2"), (8, "61.8")],
    [(0, "2025-02-02"), (2, "62"), (3, "70.13"), (4, "70.13"), (5, "58.5"), (6, "99"), (7, "69.0")],
    [(0, "평균"), (1, "60.0"), (2, "61.8"), (3, "70.1"), (4, "68.5"), (5, "58.5"), (6, "99"), (7, "68.6"), (8, "61.8")],
]


def cells_df(spark, grid=GRID, file="raw/a.xlsx", sheet="시청(시간별)"):
    rows = [(file, sheet, r, c, v) for r, row in enumerate(grid) for c, v in row]
    return spark.createDataFrame(rows, SCHEMAS["sheet_cells"])


def files_df(spark, paths):
    rows = [(p, p.rsplit("/", 1)[-1], dt.datetime(2025, 3, 1), 1) for p in paths]
    return spark.createDataFrame(rows, SCHEMAS["workbook_files"])


def test_messy_sheet(spark):
    parsed = SH.ParsedSheets(cells_df(spark), files_df(spark, ["raw/a.xlsx"]))
    lay = parsed.layout.collect()[0]
    assert (lay.header_row, lay.date_col, lay.hours, lay.day_col, lay.night_col) == (2, 0, [1, 2, 7, 22, 24], 7, 8)
    period = SH.sheet_period(parsed.cells).collect()[0]
    assert (period.year, period.month) == (2025, 2)
    hours = sorted((r.station_name, str(r.date), r.hour, r.db_level) for r in parsed.hours.collect())
    assert hours == [
        ("시청", "2025-02-01", 1, D("60.00")), ("시청", "2025-02-01", 2, D("61.50")),
        ("시청", "2025-02-01", 7, D("70.13")), ("시청", "2025-02-01", 22, D("66.00")),
        ("시청", "2025-02-02", 2, D("62.00")), ("시청", "2025-02-02", 7, D("70.13")),
        ("시청", "2025-02-02", 22, D("70.13")), ("시청", "2025-02-02", 24, D("58.50")),
    ]
    dn = [(str(r.d_kst), r.laeq_day, r.laeq_night) for r in parsed.day_night.collect()]
    assert dn == [("2025-02-01", D("68.20"), D("61.80"))]
    bad = {(r.row_idx, r.col_idx): r.reason for r in SH.bad_level_cells(parsed.levels).collect()}
    assert bad == {(3, 5): "not_a_number"}


def test_sheet_variants(spark):
    late = [[]] * 29 + [[(0, "측정일"), (1, "1")], [(0, "2025-02-01"), (1, "60")]]
    too_late = [[]] * 30 + [[(0, "측정일"), (1, "1")], [(0, "2025-02-01"), (1, "60")]]
    labels = [[(0, "측정일"), (1, "1시"), (2, "3"), (3, "Day"), (4, "낮"), (5, "밤")],
              [(0, "2025.02.01"), (1, "60"), (2, "1,234.5"), (3, "50"), (4, "51"), (5, "52")],
              [(0, "45000"), (1, "60"), (2, "61")]]
    cells = (cells_df(spark, late, "raw/late.xlsx").unionByName(cells_df(spark, too_late, "raw/too_late.xlsx"))
             .unionByName(cells_df(spark, labels, "raw/labels.xlsx")))
    files = files_df(spark, ["raw/late.xlsx", "raw/too_late.xlsx", "raw/labels.xlsx", "raw/~$late.xlsx",
                             "raw/archive/late.xlsx", "raw/x.XLSX"])
    parsed = SH.ParsedSheets(cells, files)
    assert sorted(r.path for r in parsed.kept_files.collect()) == ["raw/labels.xlsx", "raw/late.xlsx",
                                                                  "raw/too_late.xlsx"]
    lay = {r.file: r for r in parsed.layout.collect()}
    assert lay["raw/late.xlsx"].header_row == 29
    assert lay["raw/too_late.xlsx"].header_row is None
    assert lay["raw/labels.xlsx"].hours == [3] and lay["raw/labels.xlsx"].day_col == 4
    counts = {r.file: (r.hour_rows, r.day_night_rows) for r in parsed.counts().collect()}
    assert counts == {"raw/late.xlsx": (1, 0), "raw/too_late.xlsx": (0, 0), "raw/labels.xlsx": (0, 1)}
    dn = parsed.day_night.collect()[0]
    assert (dn.laeq_day, dn.laeq_night) == (D("51.00"), D("52.00"))


def test_period_skips_bad_month(spark):
    grid = [[(0, "2025년 13월"), (1, "2024년 3월")], [(0, "2025년 1월")]]
    p = SH.sheet_period(cells_df(spark, grid)).collect()[0]
    assert (p.year, p.month) == (2025, 1)


def test_station_names(spark):
    df = spark.createDataFrame([("성수(시간별) ",), (" 신촌 (시간별)",), ("신사（시간별）",)], "sheet string")
    got = {r.sheet: r.n for r in df.select("sheet", SH.station_name("sheet").alias("n")).collect()}
    assert got == {"성수(시간별) ": "성수", " 신촌 (시간별)": "신촌", "신사（시간별）": "신사（시간별）"}


def test_slot_boundaries(spark):
    slots = [1, 6, 7, 9, 10, 21, 22, 24]
    df = spark.createDataFrame([(dt.date(2025, 2, 1), s) for s in slots], "d date, h int")
    ts = TS.slot_to_utc("d", "h")
    out = df.select("h", F.date_format(ts, "yyyy-MM-dd HH:mm").alias("t"),
                    TS.part_of_day_for_slot("h").alias("p"), TS.source_month(ts).alias("m")).collect()
    got = {r.h: (r.t, r.p, str(r.m)) for r in out}
    assert got[1] == ("2025-01-31 15:00", "night", "2025-01-01")
    assert got[7] == ("2025-01-31 21:00", "day", "2025-01-01")
    assert got[10] == ("2025-02-01 00:00", "day", "2025-02-01")
    assert got[21] == ("2025-02-01 11:00", "day", "2025-02-01")
    assert got[22] == ("2025-02-01 12:00", "night", "2025-02-01")
    assert got[24] == ("2025-02-01 14:00", "night", "2025-02-01")


def test_local_hour_independent_of_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 31, 15, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    for zone in ["UTC", "Asia/Seoul", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        r = df.select(TS.local_hour_start("t").cast("string").alias("h"), TS.local_hour("t").alias("k")).first()
        assert (r.h, r.k) == ("2025-02-01 00:00:00", 0)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_energy_mean_and_rounding(spark):
    df = spark.createDataFrame([(1, 60.0), (1, 70.0), (2, 60.0), (2, 70.0), (2, 80.0), (3, 55.55)], "g int, l double")
    got = {r.g: r.leq for r in R.energy_mean(df, ["g"], "l").collect()}
    assert round(got[1], 4) == 67.4036 and round(got[2], 4) == 75.6820 and round(got[3], 2) == 55.55
    lv = spark.createDataFrame([("65.125",), ("1.015",), ("1,063.5",), ("nan",), ("7",)], "v string")
    parsed = [r.x for r in lv.select(L.parse_level("v").alias("x")).collect()]
    assert parsed == [D("65.12"), D("1.01"), None, None, D("7.00")]


def test_summary_and_average(spark):
    stations = spark.createDataFrame([(1, "a", (127.0, 37.5, 4326)), (2, "b", None)], SCHEMAS["stations"])
    daily = spark.createDataFrame([(1, dt.date(2025, 1, 1), D("70.20"), D("70.00"), None, None),
                                   (1, dt.date(2025, 1, 2), D("70.30"), D("70.10"), None, None)],
                                  SCHEMAS["noise_level_d"])
    s = ST.station_summary(stations, daily)
    rows = {r.station_id: r for r in s.collect()}
    assert rows[1].laeq_day == D("70.3") and rows[2].laeq_day is None
    avg = {r.station_id: r.average for r in ST.day_night_average(s).collect()}
    assert avg[1] == D("70.2") and avg[2] is None
    label = ST.marker_layer(s).collect()[0].label
    assert label == "<b>a</b><br>🌞 Day: 70.3 dB<br>🌙 Night: 70.1 dB<br>📊 Average: 70.2 dB"


def test_file_outcomes(spark):
    dup = [[(0, "측정일"), (1, "1"), (2, "1.0")], [(0, "2025-02-01"), (1, "60"), (2, "61")]]
    ok = [[(0, "측정일"), (1, "1")], [(0, "2025-02-01"), (1, "62")]]
    memo = [[(0, "메모")]]
    cells = (cells_df(spark, dup, "raw/b.xlsx").unionByName(cells_df(spark, ok, "raw/c.xlsx"))
             .unionByName(cells_df(spark, ok, "raw/a.xlsx")).unionByName(cells_df(spark, memo, "raw/m.xlsx")))
    loads = LD.Loads(cells, files_df(spark, ["raw/a.xlsx", "raw/b.xlsx", "raw/c.xlsx", "raw/m.xlsx"]))
    status = {r.file: r.status for r in loads.status.collect()}
    assert status == {"raw/a.xlsx": "loaded", "raw/b.xlsx": "rejected", "raw/c.xlsx": "loaded",
                      "raw/m.xlsx": "skipped"}
    batch = LD.reading_batch(loads.hours).collect()
    assert [(r.file, r.db_level) for r in batch] == [("raw/c.xlsx", D("62.00"))]
    conflicts = LD.cross_file_conflicts(loads.hours).collect()[0]
    assert (conflicts.n_files, conflicts.winning_file, conflicts.n_levels) == (2, "raw/c.xlsx", 1)
