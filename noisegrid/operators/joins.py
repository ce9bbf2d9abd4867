"""Joins against the station dimension.

The station table is small next to the facts, so joins broadcast it, but only
after its row count is checked against a bound.  Above the bound the join is
left to Spark's planner (sort-merge with AQE skew handling).  Facts are
aggregated *before* they meet the dimension wherever the grouping allows, so
the hot station never has to travel through a shuffle as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we broadcast.  A station row is under 100 bytes, so this
# caps the broadcast at tens of megabytes.
DIMENSION_MAX_ROWS = 500_000


def fits_broadcast(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def dimension(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its size is within the bound, else as is."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def facts(df: DataFrame) -> DataFrame:
    """``df`` marked as the large side of a join, which is then sorted and merged.

    Parquet packs readings so well that Spark takes millions of them for a small table, from
    their size on disk, and would broadcast them through the driver's memory.
    """
    return df.hint("merge")


def with_station_name(facts: DataFrame, stations: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """Inner join on ``station_id`` that adds the station ``name``; facts of
    unknown stations drop out."""
    names = stations.select("station_id", "name")
    return facts.join(dimension(names, max_rows), "station_id")
