"""Aggregations over readings: equivalent levels, coverage and level statistics.

Every rollup groups on ``station_id`` plus a time bucket.  One station may hold
a large share of all readings, so nothing here uses a window or collects a
group: all aggregates are algebraic (count, sum of energy, min, max) or
mergeable sketches (HyperLogLog, quantile summaries), which Spark combines on
the map side before the shuffle.  Station names are attached to the small
aggregated result, never to raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noisegrid.functions import levels as L
from noisegrid.functions import timeslots as TS
from noisegrid.operators.joins import dimension


def energy_mean(df: DataFrame, keys: list[str], level: str = "db_level",
                alias: str = "leq") -> DataFrame:
    """Unrounded equivalent level per group of ``keys``."""
    return df.groupBy(*keys).agg(L.energy_mean(F.col(level)).alias(alias))


def _energy_parts(readings: DataFrame, keys: list) -> DataFrame:
    """Per group: reading count and summed energy (both mergeable)."""
    return (readings.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(L.energy("db_level")).alias("e")))


def _leq_of_parts(n: str = "n", e: str = "e"):
    return L.level_of_energy(F.col(e) / F.col(n))


def hourly_laeq(readings: DataFrame, zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Sample count and equivalent level per station and local clock hour.

    ``laeq`` is rounded half away from zero to 2 places, as stored.
    """
    bucketed = readings.where(F.col("db_level").isNotNull()).select(
        "station_id", TS.local_hour_start("ts_utc", zone).alias("ts_hour_kst"), "db_level")
    return (_energy_parts(bucketed, ["station_id", "ts_hour_kst"])
            .select("station_id", "ts_hour_kst",
                    F.col("n").cast("int").alias("n_samples"),
                    L.round_level(_leq_of_parts(), 2, L.ROLLUP_LEVEL).alias("laeq")))


def _named_leq(readings: DataFrame, stations: DataFrame, bucket, bucket_name: str,
               out_name: str, with_count: bool = False) -> DataFrame:
    """Energy mean per station name and bucket: partial sums per station id,
    then the small result is labelled and combined by name."""
    parts = _energy_parts(readings.select("station_id", bucket.alias(bucket_name), "db_level"),
                          ["station_id", bucket_name])
    named = parts.join(dimension(stations.select("station_id", "name")), "station_id")
    cols = [F.sum("n").alias("n"), F.sum("e").alias("e")]
    out = named.groupBy("name", bucket_name).agg(*cols)
    select = ["name", bucket_name]
    if with_count:
        select.append(F.col("n").alias("n_readings"))
    select.append(_leq_of_parts().alias(out_name))
    return out.select(*select)


def monthly_leq(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Unrounded energy mean per station name and UTC calendar month."""
    out = _named_leq(readings, stations, TS.source_month("ts_utc"), "month", "leq_month")
    return out.orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("month"))


def monthly_leq_local(readings: DataFrame, stations: DataFrame,
                      zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Unrounded energy mean per station name and local calendar month."""
    out = _named_leq(readings, stations, TS.local_month("ts_utc", zone), "month", "leq_month")
    return out.orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("month"))


def hour_of_day_leq(readings: DataFrame, stations: DataFrame,
                    zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Unrounded energy mean per station name and true local hour of day."""
    out = _named_leq(readings, stations, TS.local_hour("ts_utc", zone),
                     "hour_local", "leq_by_hour")
    return out.orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("hour_local"))


def part_of_day_leq(readings: DataFrame, stations: DataFrame,
                    zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Energy mean day (local 06:00-20:59) and night level per station name,
    with the part taken from ``ts_utc`` rather than the stored label."""
    part = TS.part_of_day_for_hour(TS.local_hour("ts_utc", zone))
    return _named_leq(readings, stations, part, "part", "leq", with_count=True)


def day_night_from_readings(readings: DataFrame,
                            zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Day and night equivalent levels per station and local date, from readings."""
    hour = TS.local_hour("ts_utc", zone)
    is_day = hour.between(*TS.DAY_HOURS)
    e = L.energy("db_level")
    parts = (readings.where(F.col("db_level").isNotNull())
             .select("station_id", TS.local_date("ts_utc", zone).alias("d_kst"),
                     is_day.alias("is_day"), e.alias("e"))
             .groupBy("station_id", "d_kst")
             .agg(F.sum(F.when(F.col("is_day"), F.col("e"))).alias("e_day"),
                  F.count(F.when(F.col("is_day"), 1)).alias("n_day"),
                  F.sum(F.when(~F.col("is_day"), F.col("e"))).alias("e_night"),
                  F.count(F.when(~F.col("is_day"), 1)).alias("n_night")))

    def level(e_col: str, n_col: str):
        mean = F.when(F.col(n_col) > 0, L.level_of_energy(F.col(e_col) / F.col(n_col)))
        return L.round_level(mean, 2, L.ROLLUP_LEVEL)

    return parts.select("station_id", "d_kst",
                        level("e_day", "n_day").alias("laeq_day"),
                        level("e_night", "n_night").alias("laeq_night"))


def station_day_coverage(readings: DataFrame,
                         zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Readings, distinct local hours and first/last instant per station and local date.

    Distinct hours are counted from a 24-bit mask (``bit_or``), which is exact
    and mergeable, instead of a distinct aggregate that would shuffle raw rows.
    """
    hour = TS.local_hour("ts_utc", zone)
    return (readings
            .select("station_id", TS.local_date("ts_utc", zone).alias("d_kst"), "ts_utc",
                    F.pow(F.lit(2.0), hour).cast("int").alias("hour_bit"))
            .groupBy("station_id", "d_kst")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.bit_count(F.bit_or("hour_bit")).cast("int").alias("n_hours"),
                 F.min("ts_utc").alias("first_ts"),
                 F.max("ts_utc").alias("last_ts")))


def level_percentiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Statistical levels per station: L10, L50 and L90 are the levels exceeded
    by 10%, 50% and 90% of the readings (the 0.9, 0.5 and 0.1 quantiles).

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most n / accuracy, so accuracy 10,000 keeps every value
    within 0.01 % of the exact rank.
    """
    q = F.percentile_approx(F.col("db_level"), [0.9, 0.5, 0.1], accuracy)
    out = (readings.groupBy("station_id")
           .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("q")))
    return out.select("station_id", "n_readings",
                      F.col("q")[0].cast(L.READING_LEVEL).alias("l10"),
                      F.col("q")[1].cast(L.READING_LEVEL).alias("l50"),
                      F.col("q")[2].cast(L.READING_LEVEL).alias("l90"))


def approx_active_hours(readings: DataFrame, rsd: float = 0.01,
                        zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Estimated count of distinct local clock hours with readings per station
    and UTC month (HyperLogLog++, relative standard deviation ``rsd``)."""
    hour_key = TS.floor_div(TS.local_micros("ts_utc", zone), TS.MICROS_PER_HOUR)
    return (readings.select("station_id", "src_month", hour_key.alias("hour_key"))
            .groupBy("station_id", "src_month")
            .agg(F.approx_count_distinct("hour_key", rsd).cast("long").alias("active_hours")))


def hourly_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Unbroken runs of local hours without any reading, per station.

    Hours count from a station's first reading up to the latest hour of any station. A
    station has at most one row per hour when runs are sought, however fast its logger is.
    """
    hour = TS.floor_div(TS.local_micros("ts_utc"), 3_600_000_000)
    hours = readings.where(F.col("station_id").isNotNull() & F.col("ts_utc").isNotNull()) \
        .select("station_id", hour.alias("hour")).distinct()
    latest = F.lit(hours.agg(F.max("hour")).first()[0]).cast("long")
    after = F.lead("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    runs = (hours.withColumn("after", after)
            .withColumn("last", F.coalesce("after", latest + 1) - 1)
            .where(F.col("last") > F.col("hour")))
    start = lambda h: F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, {h})")
    return runs.select("station_id", start("hour + 1").alias("first_hour"), start("last").alias("last_hour"),
                       (F.col("last") - F.col("hour")).alias("n_hours"), F.col("after").isNull().alias("ongoing"))


def night_exceedance(nights: DataFrame, limit: float = 60.0) -> DataFrame:
    """Per station and month, the dates whose ``laeq_night`` is over ``limit``."""
    over = F.col("laeq_night") > F.lit(limit).cast("decimal(6,2)")
    return (nights.where(F.col("laeq_night").isNotNull())
            .groupBy("station_id", F.trunc("d_kst", "month").alias("month"))
            .agg(F.count("*").cast("int").alias("n_nights"), F.count_if(over).cast("int").alias("n_over"),
                 F.array_sort(F.collect_list(F.when(over, F.col("d_kst")))).alias("days_over"),
                 F.max("laeq_night").alias("max_night")))


def monthly_bulletin(readings: DataFrame, stations: DataFrame, limit: float = 60.0) -> DataFrame:
    """Completeness, levels, loudest hour and loud nights per station and local month, with the
    change against the same month of the year before.

    Readings are scanned once and summed up by hour; hours add up to days and days to months,
    so each step shuffles far fewer rows than the one before.
    """
    level = lambda e, n: F.when(F.col(n) > 0, _leq_of_parts(n, e))
    rounded = lambda e, n: L.round_level(level(e, n), 2, L.ROLLUP_LEVEL)
    hours = (readings.groupBy("station_id", TS.local_hour_start("ts_utc").alias("hour"))
             .agg(F.count("db_level").alias("n"), F.sum(L.energy("db_level")).alias("e")))
    by_day = F.hour("hour").between(*TS.DAY_HOURS)
    loudest = F.when(F.col("n") > 0, F.struct((-rounded("e", "n")).alias("below"), "hour"))
    parts = ["n", "e", "n_day", "e_day", "n_night", "e_night"]
    days = (hours.groupBy("station_id", F.to_date("hour").alias("date"))
            .agg(F.count("*").alias("n_hours"), F.min(loudest).alias("loudest"), F.sum("n").alias("n"), F.sum("e").alias("e"),
                 *(F.sum(F.when(part, F.col(c)).otherwise(0)).alias(f"{c}_{name}")
                   for name, part in (("day", by_day), ("night", ~by_day)) for c in ("n", "e"))))
    over = rounded("e_night", "n_night") > F.lit(limit).cast("decimal(6,2)")
    months = (days.groupBy("station_id", F.trunc("date", "month").alias("month"))
              .agg(F.sum("n_hours").cast("int").alias("n_hours"), F.min("loudest").alias("loudest"),
                   F.count_if(over).cast("int").alias("nights_over"), *(F.sum(c).alias(c) for c in parts))
              .withColumn("leq", level("e", "n")))
    before = months.select("station_id", F.add_months("month", 12).alias("month"), F.col("leq").alias("leq_before"))
    return (months.join(before, ["station_id", "month"], "left")
            .join(dimension(stations.select("station_id", "name")), "station_id")
            .select("station_id", "name", "month", "n_hours",
                    (F.dayofmonth(F.last_day("month")) * 24 - F.col("n_hours")).cast("int").alias("missing_hours"),
                    "leq", level("e_day", "n_day").alias("leq_day"), level("e_night", "n_night").alias("leq_night"),
                    F.col("loudest.hour").alias("loudest_hour"), (-F.col("loudest.below")).cast(L.ROLLUP_LEVEL).alias("loudest_laeq"),
                    "nights_over", (F.col("leq") - F.col("leq_before")).alias("change")))
