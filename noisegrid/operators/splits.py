"""Stations that were registered more than once, and their reunion.

Sheet names that differ only in white space, character width, case or suffix register
stations of their own. Here such names are told to be the same, and the rows of their stations
are brought together under one id.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noisegrid.operators.joins import dimension
from noisegrid.operators.sheets import SEOUL


def plain_name(name: str, suffix: str = SEOUL.suffix) -> str:
    """What is left of a station name without its spelling: equal for all names of one station."""
    return " ".join(unicodedata.normalize("NFKC", name).replace(suffix, "").split()).casefold()


def reunion(stations: DataFrame) -> DataFrame:
    """Which station each one belongs to: station_id, name and ``kept_id``, the smallest id with
    the same plain name. Stations without a name stay on their own."""

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    own = stations.groupBy("station_id").agg(F.min("name").alias("name")).withColumn("plain", plain("name"))
    same = own.where("plain is not null").groupBy("plain").agg(F.min("station_id").alias("kept_id"))
    return own.join(same, "plain", "left").select("station_id", "name", F.coalesce("kept_id", "station_id").alias("kept_id"))


def reunited(rows: DataFrame, shared: DataFrame, time: str, own_first: bool = False) -> DataFrame:
    """Rows of the stations in ``shared`` (station_id, kept_id), with ``kept_id`` and ``gives_way``.

    Where several stations of a group have rows at the same ``time``, those of the greatest
    station_id stay and the others give way; with ``own_first``, those of the kept station stay
    before all others. A window holds one moment of one group, so no station passes through one task.
    """
    rank = F.col("station_id")
    if own_first:
        rank = F.when(F.col("station_id") == F.col("kept_id"), F.lit((1 << 63) - 1)).otherwise(rank)
    best = F.max(rank).over(Window.partitionBy("kept_id", time))
    return rows.join(dimension(shared), "station_id").withColumn("gives_way", F.col(time).isNotNull() & (rank < best))
