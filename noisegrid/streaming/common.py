"""Shared pieces of the streaming jobs.

Each stream keeps a keyed aggregate in Spark's state store (checkpointed, so a
restart resumes without loss or double counting) and emits, per micro-batch,
the keys whose value changed (``update`` mode).  ``foreachBatch`` writes those
rows to ``<output>/batch_id=<n>``, overwriting that folder if a batch is
replayed after a failure, so the output is exactly-once.  The current value of
a key is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_updates(output: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return sink


def run_to_end(updates: DataFrame, checkpoint: str, output: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = (updates.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(write_updates(output))
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def latest(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value per key: the row of the latest batch that emitted it."""
    df = spark.read.parquet(output)
    best = F.max_by(F.struct(*values), F.col("batch_id"))
    return df.groupBy(*keys).agg(best.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
