"""Noise levels between the stations, for maps that show how loud places are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noisegrid.functions import levels as L

EARTH_KM = 6371.0
#: The map's bounds and steps in hundredths of a degree: (first, last) latitude and longitude.
MAP_LAT, MAP_LON = (3738, 3770), (12685, 12715)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = lambda x: F.pow(F.sin(x / 2), F.lit(2.0))
    h = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(lon2) - F.radians(lon1))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def noise_surface(stations: DataFrame, hourly: DataFrame, lat: tuple[int, int] = MAP_LAT, lon: tuple[int, int] = MAP_LON,
                  nearest_km: float = 0.05) -> DataFrame:
    """Level per grid point and local clock hour, from all placed stations with a level at that hour.

    Stations weigh by the inverse square of their distance, which counts as ``nearest_km`` if
    it is less. The grid is fixed by the map, so each station adds a fixed number of terms,
    which are summed before they are shuffled.
    """
    usual = (hourly.groupBy("station_id", F.hour("ts_hour_kst").alias("hour_kst"))
             .agg(F.avg(L.energy("laeq")).alias("energy")).where("energy is not null")
             .groupBy("station_id").agg(F.collect_list(F.struct("hour_kst", "energy")).alias("hours")))
    placed = (stations.select("station_id", F.col("geom.lat").alias("lat"), F.col("geom.lon").alias("lon"))
              .where("lat is not null and lon is not null"))
    steps = lambda ends: F.explode(F.sequence(F.lit(ends[0]), F.lit(ends[1])))
    points = (placed.join(usual, "station_id").select("lat", "lon", "hours", steps(lat).alias("y"))
              .select("lat", "lon", "hours", "y", steps(lon).alias("x")))
    away = F.greatest(distance_km(F.col("y") / 100, F.col("x") / 100, F.col("lat"), F.col("lon")), F.lit(nearest_km))
    terms = (points.select("y", "x", F.pow(away, F.lit(-2.0)).alias("weight"), F.explode("hours").alias("at"))
             .select("y", "x", "weight", "at.hour_kst", "at.energy"))
    degrees = lambda c: (F.col(c) / 100).cast("decimal(5,2)")
    return (terms.groupBy("y", "x", "hour_kst")
            .agg(F.sum(F.col("weight") * F.col("energy")).alias("sum"), F.sum("weight").alias("weights"), F.count("*").alias("n"))
            .select(degrees("y").alias("lat"), degrees("x").alias("lon"), "hour_kst",
                    L.level_of_energy(F.col("sum") / F.col("weights")).alias("level"), F.col("n").cast("int").alias("n_stations")))
