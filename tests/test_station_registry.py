"""Registering, finding, retiring, renumbering and reuniting stations, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from noisegrid.operators import integrity as IG
from noisegrid.operators import loads as LD
from noisegrid.operators import stations as ST
from noisegrid.operators.splits import plain_name
from noisegrid.sources.tables import SCHEMAS

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 9, 1)


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def at(day, hour, minute=0, month=5):
    return dt.datetime(2025, month, day, hour, minute, tzinfo=UTC)


def station(i, name):
    return i, name, (127.0 + i / 100, 37.5, 4326)


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([station(3, "강남"), station(7, "jongno"), station(5, "Jongno")], SCHEMAS["stations"])


def test_new_stations_follow_path_then_binary_name(spark, stations):
    hours = spark.createDataFrame([("b", "raw/2"), ("b", "raw/1"), ("강남", "raw/1"), ("a", "raw/2"), ("Z", "raw/2")], "station_name string, file string")
    days = spark.createDataFrame([("é", "raw/0"), ("a", "raw/3")], "station_name string, file string")
    names = LD.candidate_names(hours, days)
    assert rows(names) == [("Z", "raw/2"), ("a", "raw/2"), ("b", "raw/1"), ("é", "raw/0"), ("강남", "raw/1")]
    got = ST.register_stations(stations, names)
    assert rows(got, "station_id", "name") == [(3, "강남"), (5, "Jongno"), (7, "jongno"), (8, "é"), (9, "b"), (10, "Z"), (11, "a")]
    assert rows(ST.register_stations(got, names), "station_id", "name") == rows(got, "station_id", "name")


def test_names_resolve_exactly(spark, stations):
    names = spark.createDataFrame([("Jongno",), ("Jongno",), ("JONGNO",), ("강남 ",), ("강남",), (None,)], "station_name string")
    assert rows(ST.resolve_station(names, stations), "station_name", "station_id") == [("Jongno", 5), ("강남", 3)]


def test_stations_with_readings_are_not_deleted(spark, stations):
    readings = spark.createDataFrame([(3, at(1, 0)), (3, at(2, 0)), (5, at(1, 0, month=8))], "station_id long, ts_utc timestamp")
    hourly = spark.createDataFrame([(7, 1), (7, 2), (3, 1)], "station_id long, n int")
    daily = spark.createDataFrame([(7, 1), (5, 1)], "station_id long, n int")
    got = IG.retire_stations(stations, readings, hourly, daily, at(1, 0, month=8))
    assert rows(got) == [(3, "refused", 0, 0), (7, "deleted", 2, 1)]
    gone = got.where("outcome = 'deleted'")
    assert rows(IG.without_stations(hourly, gone)) == [(3, 1)] and rows(IG.without_stations(daily, gone)) == [(5, 1)]


def test_renumbering_is_blocked_by_rollups_of_changed_stations(spark, stations):
    rollup = lambda *ids: spark.createDataFrame([(i,) for i in ids], "station_id long")
    free = IG.rekey_plan(stations, rollup(), rollup())
    assert rows(free) == [(3, 3, False, True), (5, 1, False, True), (7, 2, False, True)]
    assert rows(IG.apply_rekey(rollup(3, 5, 7, 7, 99), free)) == [(1,), (2,), (2,), (3,), (99,)]
    assert rows(IG.rekey_plan(stations, rollup(3), rollup())) == rows(free)
    assert rows(IG.rekey_plan(stations, rollup(), rollup(7))) == [(3, 3, False, False), (5, 1, False, False), (7, 2, True, False)]


def test_plain_names():
    assert {plain_name(n) for n in ("Seo  Gu (A)", " seo gu （Ａ）(시간별)", "SEO　GU (a)（시간별）")} == {"seo gu (a)"}
