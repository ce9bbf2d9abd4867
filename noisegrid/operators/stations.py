"""Station dimension: positions, registration, coordinate updates and the map.

Positions are stored as ``geom struct<lon double, lat double, srid int>``, a
WGS84 point with longitude first.  The map layers are plain tables (summary,
centre, heat points, markers) that any renderer can draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noisegrid.functions import levels as L
from noisegrid.operators.joins import dimension

# The default point new stations get: central Seoul, SRID 4326.
DEFAULT_POINT = (126.9780, 37.5665)
WGS84 = 4326


def make_point(lon, lat, srid: int = WGS84):
    """Point struct from longitude and latitude columns."""
    return F.struct(F.col(lon).cast("double").alias("lon") if isinstance(lon, str) else lon.cast("double").alias("lon"),
                    F.col(lat).cast("double").alias("lat") if isinstance(lat, str) else lat.cast("double").alias("lat"),
                    F.lit(srid).alias("srid"))


def station_points(stations: DataFrame) -> DataFrame:
    """Station positions read back as longitude (x), latitude (y) and SRID."""
    return stations.select("station_id", F.col("geom.lon").alias("lon"),
                           F.col("geom.lat").alias("lat"), F.col("geom.srid").alias("srid"))


def update_coordinates(stations: DataFrame, coords: DataFrame) -> DataFrame:
    """Set ``geom`` from an ``(id, lon, lat)`` list.  Other stations keep their
    stored position (NULL included); ids that match no station are ignored."""
    c = coords.select(F.col("id").alias("station_id"),
                      make_point(F.col("lon"), F.col("lat")).alias("new_geom"),
                      F.lit(True).alias("matched"))
    joined = stations.join(dimension(c), "station_id", "left")
    return joined.select("station_id", "name",
                         F.when(F.col("matched"), F.col("new_geom"))
                         .otherwise(F.col("geom")).alias("geom"))


def register_stations(stations: DataFrame, names: DataFrame,
                      default_point: tuple[float, float] = DEFAULT_POINT) -> DataFrame:
    """Add unseen station names with new ids after the largest stored id.

    ``names`` has ``station_name`` and ``first_path`` (the smallest path of a
    loaded workbook naming it).  A name with no exactly equal stored name is
    new.  New ids follow ``first_path``, then the name in binary order, and new
    stations sit at ``default_point``.  Existing rows never change, so a second
    run adds nothing.  Only the new names are ranked, and they are bounded by
    the size of the station dimension.
    """
    new = (names.join(stations.select(F.col("name").alias("station_name")), "station_name", "left_anti")
           .groupBy("station_name").agg(F.min("first_path").alias("first_path")))
    top = stations.agg(F.max("station_id")).first()[0] or 0
    order = Window.orderBy(F.col("first_path"), F.col("station_name").cast("binary"))
    added = new.select((F.lit(top) + F.row_number().over(order)).cast("long").alias("station_id"),
                       F.col("station_name").alias("name"),
                       make_point(F.lit(default_point[0]), F.lit(default_point[1])).alias("geom"))
    return stations.select("station_id", "name", "geom").unionByName(added)


def resolve_station(names: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids of names that equal a stored name exactly; others drop out."""
    s = stations.select(F.col("name").alias("station_name"), "station_id")
    return names.select("station_name").distinct().join(dimension(s), "station_name")


def stations_with_daily(stations: DataFrame, daily: DataFrame) -> DataFrame:
    """Every station with its daily rows; a station without any gets one row of NULLs."""
    d = daily.select("station_id", "d_kst", "laeq_day", "laeq_night")
    return stations.select("station_id", "name").join(d, "station_id", "left")


def station_summary(stations: DataFrame, daily: DataFrame) -> DataFrame:
    """Position and arithmetic-mean published day and night levels per station,
    rounded half away from zero to 1 place; NULL without values.  Daily rows
    are aggregated before they meet the stations."""
    means = daily.groupBy("station_id").agg(
        F.avg("laeq_day").cast(L.SUMMARY_LEVEL).alias("laeq_day"),
        F.avg("laeq_night").cast(L.SUMMARY_LEVEL).alias("laeq_night"))
    out = stations.join(means, "station_id", "left").select(
        "station_id", F.col("geom.lat").alias("lat"), F.col("geom.lon").alias("lon"),
        "name", "laeq_day", "laeq_night")
    return out.orderBy(F.asc_nulls_last("station_id"))


def day_night_average(summary: DataFrame) -> DataFrame:
    """``(day + night) / 2`` of the rounded summary levels, half to even at 1 place."""
    avg = F.bround((F.col("laeq_day") + F.col("laeq_night")) / F.lit(2), 1).cast(L.SUMMARY_LEVEL)
    return summary.select("station_id", avg.alias("average"))


def map_center(stations: DataFrame) -> DataFrame:
    """Unweighted mean latitude and longitude of placed stations."""
    placed = stations.where(F.col("geom").isNotNull())
    return placed.agg(F.avg("geom.lat").alias("lat"), F.avg("geom.lon").alias("lon"))


def heat_points(stations: DataFrame) -> DataFrame:
    """One point per placed station, weight always 1: it shows where stations are."""
    return (stations.where(F.col("geom").isNotNull())
            .select("station_id", F.col("geom.lat").alias("lat"), F.col("geom.lon").alias("lon"),
                    F.lit(1).alias("weight")))


def _level_text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("-"))


def marker_label(name: str = "name", day: str = "laeq_day", night: str = "laeq_night",
                 average: str = "average"):
    return F.concat(F.lit("<b>"), F.col(name), F.lit("</b><br>🌞 Day: "), _level_text(day),
                    F.lit(" dB<br>🌙 Night: "), _level_text(night),
                    F.lit(" dB<br>📊 Average: "), _level_text(average), F.lit(" dB"))


def with_average(summary: DataFrame) -> DataFrame:
    avg = F.bround((F.col("laeq_day") + F.col("laeq_night")) / F.lit(2), 1).cast(L.SUMMARY_LEVEL)
    return summary.withColumn("average", avg)


def marker_layer(summary: DataFrame) -> DataFrame:
    """Position, name tooltip and a day/night/average label per placed station."""
    s = with_average(summary).where(F.col("lat").isNotNull())
    return s.select("station_id", "lat", "lon", F.col("name").alias("tooltip"),
                    marker_label().alias("label"))


def station_map_data(summary: DataFrame) -> DataFrame:
    """Everything the level map draws, one row per placed station."""
    s = with_average(summary).where(F.col("lat").isNotNull())
    return s.select("station_id", "lat", "lon", "name", "laeq_day", "laeq_night", "average",
                    F.col("name").alias("tooltip"), marker_label().alias("label"),
                    F.lit(1).alias("weight"))
