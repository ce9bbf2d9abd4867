"""Approximate statistics stay within their stated error of exact answers
computed by brute force in DuckDB."""

from __future__ import annotations

import math

import duckdb

from conftest import data_dir
from noisegrid.plans import reports


def _duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW noise_reading AS SELECT * FROM read_parquet('{tables_dir}/noise_reading.parquet')")
    return con


def test_active_hours_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = dict(((r[0], r[1]), r[2]) for r in _duck(d).execute(
        "SELECT station_id, src_month, count(DISTINCT date_trunc('hour', make_timestamp(epoch_us(ts_utc) + 32400000000))) "
        "FROM noise_reading GROUP BY 1, 2").fetchall())
    got = {(r.station_id, r.src_month): r.active_hours for r in reports.approx_active_hours_job(spark, d).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_percentiles_rank_within_one_percent(spark):
    d = data_dir("sf0.01")
    con = _duck(d)
    levels = {}
    for sid, lvl in con.execute("SELECT station_id, db_level FROM noise_reading ORDER BY 1, 2").fetchall():
        levels.setdefault(sid, []).append(lvl)
    for r in reports.level_percentiles_approx_job(spark, d).collect():
        vals = levels[r.station_id]
        n = len(vals)
        assert r.n_readings == n
        assert r.l10 >= r.l50 >= r.l90
        for q, v in ((0.9, r.l10), (0.5, r.l50), (0.1, r.l90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.station_id, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r.station_id, q, v)
