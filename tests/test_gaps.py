"""Missing hours and loud nights on readings made up for the test."""

import datetime as dt

from noisegrid.operators import rollups
from noisegrid.plans import reports


def test_runs_of_missing_hours(spark):
    at = lambda h, m=0: dt.datetime(2025, 1, 31, 10, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h, minutes=m)
    rows = [(1, at(0)), (1, at(0, 30)), (1, at(1)), (1, at(8)), (2, at(3)), (2, at(5)), (3, at(8, 59))]
    got = sorted(map(tuple, rollups.hourly_coverage_gaps(spark.createDataFrame(rows, "station_id long, ts_utc timestamp")).collect()))
    local = lambda h: dt.datetime(2025, 1, 31, 19) + dt.timedelta(hours=h)
    assert got == [(1, local(2), local(7), 6, False), (2, local(4), local(4), 1, False), (2, local(6), local(8), 3, True)]


def test_loud_nights_by_month(spark, small_dir):
    nights = [r for r in reports.day_night_from_readings_job(spark, small_dir).collect() if r.laeq_night is not None]
    got = {(r.station_id, r.month): r for r in reports.night_exceedance_days_job(spark, small_dir).collect()}
    assert set(got) == {(r.station_id, r.d_kst.replace(day=1)) for r in nights}
    for (station, month), r in got.items():
        own = [n for n in nights if n.station_id == station and n.d_kst.replace(day=1) == month]
        assert r.days_over == sorted(n.d_kst for n in own if n.laeq_night > 60) and r.n_over == len(r.days_over)
        assert r.n_nights == len(own) and r.max_night == max(n.laeq_night for n in own)
