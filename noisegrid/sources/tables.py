"""Stored tables of the monitoring network.

A *tables directory* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files, partitioned or not).  Readers return plain
DataFrames; projections and filters applied later are pushed into the scan by
Catalyst, so callers never select columns up front.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEOM = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("srid", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sheet_cells": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
    "workbook_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]),
    "stations": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("geom", GEOM),
    ]),
    "station_coords": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]),
    "noise_reading": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("db_level", T.DecimalType(5, 2)),
        T.StructField("part_of_day", T.StringType()),
        T.StructField("src_month", T.DateType()),
    ]),
    "noise_level_h": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("ts_hour_kst", T.TimestampNTZType()),
        T.StructField("n_samples", T.IntegerType()),
        T.StructField("laeq", T.DecimalType(6, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "noise_level_d": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("d_kst", T.DateType()),
        T.StructField("laeq_day", T.DecimalType(6, 2)),
        T.StructField("laeq_night", T.DecimalType(6, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
}

TABLES = tuple(SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the stored tables of one tables directory.

    The files of a table are listed when it is first used, so all that is built from one
    object sees the same rows, even if a load adds files meanwhile.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            setattr(self, name, read_table(self.spark, self.dir, name))
            return self.__dict__[name]
        raise AttributeError(name)
