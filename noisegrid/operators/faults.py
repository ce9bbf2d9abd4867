"""Readings that are out of line with what their station usually measures.

Medians are exact, yet no station's readings meet in one task: levels have two decimals, so a
station and hour of day has some thousands of different levels at most, and the counts of
these tell the median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noisegrid.functions import timeslots as TS
from noisegrid.operators.joins import dimension

GROUP = ["station_id", "hour_of_day"]


def counted_median(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group, from rows that say how often (``n``) it occurs.

    With an even number of values it is the mean of the middle two.
    """
    order = Window.partitionBy(*keys).orderBy(value)
    upto, total = F.sum("n").over(order), F.sum("n").over(Window.partitionBy(*keys))
    ranked = counts.withColumn("upto", upto).withColumn("total", total)
    first = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col(value)))
    middle = lambda add: F.floor((F.col("total") + add) / 2)
    return ranked.groupBy(*keys).agg(((first(middle(1)) + first(middle(2))) / 2).alias("median"))


def usual_levels(readings: DataFrame, zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Per station and local hour of day: ``usual_level``, the median, and ``spread``, the median
    distance from it."""
    counts = (readings.where("db_level is not null")
              .groupBy("station_id", TS.local_hour("ts_utc", zone).alias("hour_of_day"), "db_level").agg(F.count("*").alias("n")))
    usual = counted_median(counts, GROUP, "db_level").withColumnRenamed("median", "usual_level")
    away = (counts.join(usual, GROUP).groupBy(*GROUP, F.abs(F.col("db_level") - F.col("usual_level")).alias("away"))
            .agg(F.sum("n").alias("n")))
    return usual.join(counted_median(away, GROUP, "away").withColumnRenamed("median", "spread"), GROUP)


def suspect_readings(readings: DataFrame, least: float = 10.0, spreads: float = 6.0,
                     zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Readings over ``least`` dB and over ``spreads`` times the spread from their station's usual
    level at that hour of day, with both values and ``kind``, 'high' or 'low'.

    Every reading counts towards the usual level. One without a level is never suspect.
    """
    usual = usual_levels(readings, zone).select(*GROUP, *(F.col(c).cast("double").alias(c) for c in ("usual_level", "spread")))
    away: Column = F.col("db_level").cast("double") - F.col("usual_level")
    return (readings.withColumn("hour_of_day", TS.local_hour("ts_utc", zone)).join(dimension(usual), GROUP)
            .where((F.abs(away) > least) & (F.abs(away) > spreads * F.col("spread")))
            .withColumn("kind", F.when(away > 0, "high").otherwise("low")).drop("hour_of_day"))
