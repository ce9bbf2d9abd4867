"""Clocks of other cities, suspect readings and the noise surface against plain calculations."""

import datetime as dt
import math
import random
from statistics import median
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from noisegrid.functions import timeslots as TS
from noisegrid.operators import faults, surface
from noisegrid.operators import loads as LD
from noisegrid.operators.sheets import Network

UTC = dt.timezone.utc


@pytest.fixture(params=["UTC", "America/New_York"])
def session_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["Europe/Berlin", "Australia/Lord_Howe", "Asia/Kolkata", "Asia/Seoul"])
def test_slots_by_a_zones_clocks(spark, session_zone, zone):
    days = [dt.date(2025, m, 1) + dt.timedelta(days=d) for m in (3, 4, 10) for d in range(31)]
    rows = spark.createDataFrame([(d, h) for d in days for h in range(1, 25)], "d date, h int")
    got = rows.select("d", "h", F.unix_micros(TS.slot_to_utc("d", "h", zone)).alias("t")).collect()
    for r in got:
        wall = dt.datetime.combine(r.d, dt.time(r.h - 1))
        found = [u for f in (0, 1) if (u := wall.replace(tzinfo=ZoneInfo(zone), fold=f).astimezone(UTC)).astimezone(ZoneInfo(zone)).replace(tzinfo=None) == wall]
        assert r.t == (max(found).timestamp() * 1e6 if found else None), (zone, wall)


def test_local_hours_by_a_zones_clocks(spark, session_zone):
    starts = [dt.datetime(2025, 3, 29, tzinfo=UTC), dt.datetime(2025, 10, 25, tzinfo=UTC)]
    seconds = [(int(s.timestamp()) + 1800 * i,) for s in starts for i in range(100)]
    rows = spark.createDataFrame(seconds, "s long").select("s", F.timestamp_seconds("s").alias("t"))
    for zone in ("Europe/Berlin", "Asia/Kolkata"):
        for r in rows.select("s", TS.local_hour("t", zone).alias("h"), TS.local_date("t", zone).alias("d")).collect():
            local = dt.datetime.fromtimestamp(r.s, ZoneInfo(zone))
            assert (r.h, r.d) == (local.hour, local.date())


def test_a_network_sets_skipped_hours_aside(spark):
    rows = [("f", "A", dt.date(2025, 3, 30), h, 50.0 + h) for h in range(1, 25)]
    hours = spark.createDataFrame(rows, "file string, station_name string, date date, hour int, db_level double")
    berlin = Network(day_slots=(7, 22), zone="Europe/Berlin")
    batch = LD.reading_batch(hours, berlin)
    assert batch.count() == 23 and batch.where("part_of_day = 'day'").count() == 16
    assert [r.hour for r in LD.skipped_hours(hours, berlin).collect()] == [3]


def test_zone_rules_are_applied_once_per_slot(spark):
    rows = [("f", f"station {s}", dt.date(2025, 7, 1), h, 50.0) for s in range(20) for h in (1, 2)]
    hours = spark.createDataFrame(rows, "file string, station_name string, date date, hour int, db_level double")
    batch = LD.reading_batch(hours, Network(zone="Europe/Berlin"))
    assert batch.count() == 40 and "convert_timezone" not in batch._jdf.queryExecution().toString()


def test_suspects_equal_plain_medians(spark):
    r = random.Random(3)
    rows = [(i, s, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i * 7), round(r.gauss(60, s) if r.random() < .97 else r.uniform(0, 130), 2))
            for s in (1, 3) for i in range(s * 10_000, s * 10_000 + 2000)]
    rows += [(1, 9, dt.datetime(2025, 1, 1), 10.0), (2, 9, dt.datetime(2025, 1, 1, 0, 5), 90.0), (3, 9, dt.datetime(2025, 1, 1), None)]
    readings = spark.createDataFrame(rows, "reading_id long, station_id long, t timestamp_ntz, level double").select(
        "reading_id", "station_id", F.timestamp_seconds(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "t")).alias("ts_utc"),
        F.col("level").cast("decimal(5,2)").alias("db_level"))
    groups = {}
    for i, s, t, level in rows:
        if level is not None:
            groups.setdefault((s, (t.hour + 9) % 24), []).append((i, level))
    want = {}
    for members in groups.values():
        usual = median(v for _, v in members)
        spread = median(abs(v - usual) for _, v in members)
        want |= {i: (round(usual, 3), round(spread, 4), "high" if v > usual else "low") for i, v in members
                 if abs(v - usual) > 10 + 1e-9 and abs(v - usual) > 6 * spread + 1e-9}
    got = {r.reading_id: (round(r.usual_level, 3), round(r.spread, 4), r.kind) for r in faults.suspect_readings(readings).collect()}
    assert got == want and len(want) > 30


def test_surface_equals_plain_sums(spark):
    places = {1: (37.5, 127.0), 2: (37.5, 127.0), 3: (37.61, 126.9), 4: (35.0, 129.0), 5: None}
    stations = spark.createDataFrame([(i, p and (p[1], p[0], 4326)) for i, p in places.items()], "station_id long, geom struct<lon double, lat double, srid int>")
    levels = [(s, dt.datetime(2025, 1, d, h), 50.0 + 3 * s + d + h) for s in places for d in (1, 2) for h in (0, 7) if (s, h) != (3, 7)]
    hourly = spark.createDataFrame(levels, "station_id long, ts_hour_kst timestamp_ntz, laeq double")
    got = {(float(r.lat), float(r.lon), r.hour_kst): r for r in surface.noise_surface(stations, hourly, (3749, 3751), (12699, 12701)).collect()}
    assert len(got) == 3 * 3 * 2

    def away(a, b):
        (y1, x1), (y2, x2) = (map(math.radians, p) for p in (a, b))
        cos = math.sin(y1) * math.sin(y2) + math.cos(y1) * math.cos(y2) * math.cos(x1 - x2)
        return max(0.05, 6371 * math.acos(min(1, cos)))

    for (lat, lon, hour), r in got.items():
        terms = []
        for s, place in places.items():
            own = [10 ** (v / 10) for i, t, v in levels if i == s and t.hour == hour]
            if place and own:
                terms.append((away((lat, lon), place) ** -2, sum(own) / len(own)))
        want = 10 * math.log10(sum(w * e for w, e in terms) / sum(w for w, _ in terms))
        assert r.n_stations == len(terms) and r.level == pytest.approx(want, abs=1e-4)
