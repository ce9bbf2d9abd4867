"""Workbooks ingested continuously as they land.

The landing listing arrives as a stream (in ``modified_at`` order). Each micro-batch parses only
its own workbooks and loads them onto the latest version of the tables (``noisegrid.versions``).
Where workbooks overlap, the greatest path wins whatever the arrival order, so the tables end up
as after one ingest of all files. Each version notes its micro-batch: one that is replayed after
a restart is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noisegrid.operators.sheets import workbook_file_list
from noisegrid.plans.monthly import load_workbooks, refresh_all_hours
from noisegrid.sources.tables import SCHEMAS, Tables
from noisegrid.versions import Store


def stream_workbook_ingest(spark: SparkSession, arrivals: str, tables_dir: str, cells: DataFrame,
                           checkpoint: str, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Load workbooks as their listings arrive, a path only once however often it does.

    The tables are kept in the store in ``folder``. Returns the outcome of every workbook so far.
    """
    store, coords = Store(spark, folder, tables_dir), Tables(spark, tables_dir).station_coords
    if "hours_refreshed" not in store.notes():
        refresh_all_hours(store)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if store.notes().get("batch", -1) >= batch_id:
            return
        known = store.read("workbook_loads").select(F.col("file").alias("path"))
        new = workbook_file_list(batch).dropDuplicates(["path"]).join(known, "path", "left_anti")
        if not new.isEmpty():
            load_workbooks(store, new, cells, coords, batch=batch_id)

    stream = (spark.readStream.schema(SCHEMAS["workbook_files"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(arrivals))
    stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch) \
        .trigger(availableNow=True).start().awaitTermination()
    return store.read("workbook_loads").select("file", "status", "hour_rows", "day_night_rows")
