"""Each station's loudest hour per local date, kept current as hourly rows arrive.

Rows may arrive for any past date; the state holds one best (level, hour) per
station-day, compared as ``min(struct(-laeq, hour))`` so a tie goes to the
earliest hour whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noisegrid.sources.tables import SCHEMAS
from noisegrid.streaming.common import latest, run_to_end

KEY = ["station_id", "d_kst"]


def day_peak_updates(hourly: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("laeq")).alias("neg"), F.hour("ts_hour_kst").alias("h")))
    return (hourly.select("station_id", F.col("ts_hour_kst").cast("date").alias("d_kst"), "ts_hour_kst", "laeq")
            .groupBy(*KEY).agg(best.alias("b"))
            .select(*KEY, F.col("b.neg").alias("neg"), F.col("b.h").alias("hour_kst")))


def stream_day_peaks(spark: SparkSession, arrivals: str, checkpoint: str, output: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Run the stream over the hourly files in ``arrivals`` and return the
    current day peaks (equal to the batch day peaks over all rows)."""
    stream = (spark.readStream.schema(SCHEMAS["noise_level_h"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(arrivals))
    run_to_end(day_peak_updates(stream), checkpoint, output)
    cur = latest(spark, output, KEY, ["neg", "hour_kst"])
    return cur.select(*KEY, "hour_kst", (-F.col("neg")).cast("decimal(6,2)").alias("laeq"))
