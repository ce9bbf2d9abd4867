"""Hourly equivalent levels maintained while readings arrive.

Readings arrive as Parquet files in any time order, some months late, and all
of them count, so there is no watermark: the state holds one (count, energy)
pair per station and local hour, the size of the hourly table itself.  Late
readings update their hour's row in a later micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noisegrid.functions import levels as L
from noisegrid.functions import timeslots as TS
from noisegrid.sources.tables import SCHEMAS
from noisegrid.streaming.common import latest, run_to_end

KEY = ["station_id", "ts_hour_kst"]


def hourly_updates(readings: DataFrame, zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    return (readings.where(F.col("db_level").isNotNull())
            .select("station_id", TS.local_hour_start("ts_utc", zone).alias("ts_hour_kst"),
                    L.energy("db_level").alias("e"))
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("e").alias("e")))


def stream_hourly_laeq(spark: SparkSession, arrivals: str, checkpoint: str, output: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Run the stream over the reading files in ``arrivals`` and return the
    current hourly levels (equal to the batch rollup over all readings)."""
    stream = (spark.readStream.schema(SCHEMAS["noise_reading"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(arrivals))
    run_to_end(hourly_updates(stream), checkpoint, output)
    cur = latest(spark, output, KEY, ["n", "e"])
    return cur.select(*KEY, F.col("n").cast("int").alias("n_samples"),
                      L.round_level(L.level_of_energy(F.col("e") / F.col("n")), 2, L.ROLLUP_LEVEL).alias("laeq"))
