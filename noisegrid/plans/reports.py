"""Read-only jobs over the stored tables: rollups, peaks, stations and the map.

Each job takes a Spark session and a tables directory and returns a DataFrame;
nothing is collected.  Jobs that also write outputs live in ``plans.ingest``,
``plans.maintenance`` and ``plans.exports``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noisegrid.operators import peaks as P
from noisegrid.operators import rollups as R
from noisegrid.operators import stations as S
from noisegrid.operators import surface
from noisegrid.sources.tables import Tables

# The quarter selected by the range job, in UTC.
QUARTER_FROM = dt.datetime(2025, 1, 1)
QUARTER_TO = dt.datetime(2025, 4, 1)
# The half year of the range-peak report, as local dates.
HALF_FROM = dt.date(2025, 1, 1)
HALF_TO = dt.date(2025, 7, 1)


def readings_in_range(readings: DataFrame, from_utc: dt.datetime | None = None,
                      to_utc: dt.datetime | None = None) -> DataFrame:
    """Readings with ``ts_utc`` in ``[from_utc, to_utc)``; either bound is optional.

    Bounds are naive UTC datetimes, turned into instant literals so the filter
    reaches the Parquet scan as a pushed predicate.  ``src_month`` is not used
    for pruning: stored values may disagree with ``ts_utc``.
    """
    df = readings
    if from_utc is not None:
        df = df.where(F.col("ts_utc") >= _instant(from_utc))
    if to_utc is not None:
        df = df.where(F.col("ts_utc") < _instant(to_utc))
    return df


def _instant(naive_utc: dt.datetime):
    """An instant literal from a naive UTC datetime, independent of the session zone."""
    return F.lit(naive_utc.replace(tzinfo=dt.timezone.utc))


def readings_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the first quarter of 2025, by UTC time."""
    return readings_in_range(Tables(spark, tables_dir).noise_reading, QUARTER_FROM, QUARTER_TO)


def hourly_slice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.hourly_slice(Tables(spark, tables_dir).noise_level_h)


def readings_with_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    from noisegrid.operators.joins import with_station_name
    return with_station_name(t.noise_reading, t.stations).select("reading_id", "name", "ts_utc", "db_level")


def hourly_laeq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_laeq(Tables(spark, tables_dir).noise_reading)


def monthly_leq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.monthly_leq(t.noise_reading, t.stations)


def monthly_leq_local_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.monthly_leq_local(t.noise_reading, t.stations)


def hour_of_day_leq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.hour_of_day_leq(t.noise_reading, t.stations)


def part_of_day_leq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.part_of_day_leq(t.noise_reading, t.stations)


def day_night_from_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.day_night_from_readings(Tables(spark, tables_dir).noise_reading)


def station_day_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.station_day_coverage(Tables(spark, tables_dir).noise_reading)


def level_percentiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.level_percentiles_approx(Tables(spark, tables_dir).noise_reading)


def approx_active_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_active_hours(Tables(spark, tables_dir).noise_reading)


def day_night_discrepancy(daily: DataFrame, computed: DataFrame) -> DataFrame:
    """Published day/night levels next to those computed from readings."""
    stored = daily.select("station_id", "d_kst", F.col("laeq_day").alias("stored_day"),
                          F.col("laeq_night").alias("stored_night"))
    fresh = computed.select("station_id", "d_kst", F.col("laeq_day").alias("computed_day"),
                            F.col("laeq_night").alias("computed_night"))
    both = stored.join(fresh, ["station_id", "d_kst"])
    return both.select("station_id", "d_kst", "stored_day", "stored_night", "computed_day", "computed_night",
                       (F.col("stored_day") - F.col("computed_day")).cast("decimal(7,2)").alias("diff_day"),
                       (F.col("stored_night") - F.col("computed_night")).cast("decimal(7,2)").alias("diff_night"))


def day_night_discrepancy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return day_night_discrepancy(t.noise_level_d, R.day_night_from_readings(t.noise_reading))


def day_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.day_peak(P.hourly_slice(Tables(spark, tables_dir).noise_level_h))


def global_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.global_peak(P.day_peak(P.hourly_slice(Tables(spark, tables_dir).noise_level_h)))


def peak_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.peak_report(P.hourly_slice(Tables(spark, tables_dir).noise_level_h))


def range_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peaks of the first half of 2025 only: the global peak is that range's."""
    sliced = P.hourly_slice(Tables(spark, tables_dir).noise_level_h, date_from=HALF_FROM, date_to=HALF_TO)
    return P.peak_report(sliced)


def station_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.station_points(Tables(spark, tables_dir).stations)


def stations_with_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.stations_with_daily(t.stations, t.noise_level_d)


def station_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.station_summary(t.stations, t.noise_level_d)


def map_center_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.map_center(Tables(spark, tables_dir).stations)


def day_night_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.day_night_average(S.station_summary(t.stations, t.noise_level_d))


def heat_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.heat_points(Tables(spark, tables_dir).stations)


def marker_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.marker_layer(S.station_summary(t.stations, t.noise_level_d))


def hourly_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logger outages: runs of hours in which a station sent nothing."""
    return R.hourly_coverage_gaps(Tables(spark, tables_dir).noise_reading)


def night_exceedance_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nights louder than 60 dB, per station and month."""
    return R.night_exceedance(day_night_from_readings_job(spark, tables_dir), limit=60.0)


def noise_surface_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated level across the whole map for each hour of day."""
    t = Tables(spark, tables_dir)
    return surface.noise_surface(t.stations, t.noise_level_h)


def monthly_bulletin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly noise bulletin of every station."""
    t = Tables(spark, tables_dir)
    return R.monthly_bulletin(t.noise_reading, t.stations)
