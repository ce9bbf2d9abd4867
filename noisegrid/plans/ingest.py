"""Loading landed workbooks into the station, reading, hourly and daily tables.

One ingest handles every landed workbook at once.  It runs as a sequence of
steps, each writing its output into the ingest's own folder (fixed by the
inputs, so a restarted ingest finds its earlier work):

1. ``status``    per-file outcome, and the quarantined repeated keys
2. ``stations``  registered names, then coordinates applied
3. ``readings``  the readings partitioned by ``src_month``; only the months
                 that the batch touches are merged, the others pass through
4. ``hourly``    hourly levels refreshed over the merged readings
5. ``daily``     day/night levels merged

The tables are written as ``<table>.parquet``, so the folder is a tables
directory: reports read it, and the next ingest loads on top of it.  A step
counts as done once its output has Spark's ``_SUCCESS`` marker; a finished
ingest is recognised without parsing a workbook again.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noisegrid import storage
from noisegrid.functions import timeslots as TS
from noisegrid.operators import loads as LD
from noisegrid.operators import merge as M
from noisegrid.operators import stations as ST
from noisegrid.sources import workbooks as WB
from noisegrid.sources.tables import SCHEMAS, Tables, table_path

# The load time stamped on merged rows, local wall time.
LOAD_TIME = dt.datetime(2026, 1, 10, 0, 0, 0)

# Tables that an ingest loads onto.
STORED = ("stations", "station_coords", "noise_reading", "noise_level_h", "noise_level_d")
# Readings that a task merges, and that a file holds: few enough to be sorted in memory.
ROWS_PER_TASK = 1_000_000
ROWS_PER_FILE = 250_000
STEPS = ("status", "stations", "readings", "hourly", "daily")


class Interrupted(RuntimeError):
    """Raised by ``run(stop_after=...)`` to rehearse a stop after a step."""


def write_merged_readings(stored: DataFrame, batch: DataFrame, path: str, by_month: bool = False) -> DataFrame:
    """Write ``stored`` with a resolved readings batch merged in to ``path``,
    partitioned by ``src_month``; returns the written table.

    A batch row can only meet stored rows of its own UTC month, so the months in the batch say
    which rows are merged. With ``by_month`` (``stored`` is laid out by month already) all others
    are copied without a shuffle. Every month is written once, by as many tasks as its size
    asks for.
    """
    spark, month = stored.sparkSession, TS.source_month("ts_utc")
    found = stored.groupBy(month.alias("month")).agg(F.count("*").alias("n"), F.max("reading_id").alias("top")).collect()
    new = {r["month"]: r["count"] for r in batch.groupBy(month.alias("month")).count().collect()}
    top = max((r["top"] or 0 for r in found), default=0)
    rest = None
    if by_month:
        touched = F.coalesce(month.isin(list(new)), F.lit(False))
        stored, rest = stored.where(touched), stored.where(~touched)
        found = [r for r in found if r["month"] in new]
    n_rows = sum(r["n"] for r in found) + sum(new.values())
    slices = -(-n_rows // (ROWS_PER_FILE * max(1, len({r["month"] for r in found} | set(new))))) or 1
    # Spark writes shuffles to more partitions than it is set to use by way of memory.
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK))
    merged = M.laid_out_readings(stored, batch, top + 1, slices, tasks)
    if rest is not None:
        merged = merged.unionByName(rest.select(*M.READING_COLUMNS))
    storage.write_parquet(merged.sortWithinPartitions("src_month", "station_id", "ts_utc"), path, ["src_month"])
    return spark.read.schema(SCHEMAS["noise_reading"]).parquet(path)


class Ingest:
    """One resumable ingest of a tables directory's landed workbooks."""

    def __init__(self, spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME,
                 folder: str | None = None, landing_dir: str = "raw",
                 files: DataFrame | None = None, cells: DataFrame | None = None):
        """``files`` and ``cells`` default to the tables directory's landing
        listing and cell table; the stored tables always come from it."""
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.now = now
        self.landing_dir = landing_dir
        self.listing = files if files is not None else self.tables.workbook_files
        self._cells = cells
        if folder is None:  # new workbooks or changed tables make a new run
            landed = self.listing.agg(
                F.count("*"), F.sum(F.xxhash64("path", "size_bytes", "modified_at") % (1 << 40))).first()
            changed = [storage.modified_at(spark, table_path(tables_dir, name)) for name in STORED]
            folder = storage.stable_folder(spark, "ingest", tables=tables_dir, now=now, landed=list(landed), changed=changed)
        self.folder = folder

    def cells(self) -> DataFrame:
        """Every cell of the landed workbooks."""
        return self._cells if self._cells is not None else self.tables.sheet_cells

    @cached_property
    def loads(self) -> LD.Loads:
        return LD.Loads(self.cells(), self.listing, self.landing_dir)

    def out(self, name: str) -> str:
        """Where an output goes; stored tables keep their place in a tables directory."""
        return table_path(self.folder, name) if name in SCHEMAS else f"{self.folder}/{name}"

    # -- steps -------------------------------------------------------------

    def status(self) -> DataFrame:
        path = self.out("status")
        if not storage.is_complete(self.spark, path):
            quarantine = self.loads.duplicates
            storage.write_parquet(quarantine, self.out("rejected_keys"))
            storage.write_parquet(self.outcomes(), path)
        return self.spark.read.parquet(path)

    def outcomes(self) -> DataFrame:
        """What becomes of each workbook, with its parsed row counts."""
        return self.loads.status

    def loaded_hours(self) -> DataFrame:
        return LD.loaded_rows(self.loads.parsed.hours, self.status())

    def loaded_day_night(self) -> DataFrame:
        return LD.loaded_rows(self.loads.parsed.day_night, self.status())

    def stations(self) -> DataFrame:
        path = self.out("stations")
        if not storage.is_complete(self.spark, path):
            names = LD.candidate_names(self.loaded_hours(), self.loaded_day_night())
            registered = ST.register_stations(self.tables.stations, names)
            placed = ST.update_coordinates(registered, self.tables.station_coords)
            storage.write_parquet(self.tables.station_coords.coalesce(1), self.out("station_coords"))
            storage.write_parquet(placed.coalesce(1), path)
        return self.spark.read.schema(SCHEMAS["stations"]).parquet(path)

    def reading_batch(self) -> DataFrame:
        batch = LD.reading_batch(self.loaded_hours())
        return LD.resolve(batch, self.stations()).select("station_id", "ts_utc", "db_level", "part_of_day")

    def readings(self) -> DataFrame:
        path = self.out("noise_reading")
        if not storage.is_complete(self.spark, path):
            stored = table_path(self.tables.dir, "noise_reading")
            batch = storage.materialize(self.reading_batch(), self.out("reading_batch"), reuse=True)
            write_merged_readings(self.tables.noise_reading, batch, path,
                                  by_month=storage.is_partitioned(self.spark, stored, "src_month"))
        return self.spark.read.schema(SCHEMAS["noise_reading"]).parquet(path)

    def hourly(self) -> DataFrame:
        path = self.out("noise_level_h")
        if not storage.is_complete(self.spark, path):
            refreshed = M.refresh_hourly(self.tables.noise_level_h, self.readings(), self.now)
            storage.write_parquet(refreshed, path)
        return self.spark.read.schema(SCHEMAS["noise_level_h"]).parquet(path)

    def daily(self) -> DataFrame:
        path = self.out("noise_level_d")
        if not storage.is_complete(self.spark, path):
            batch = LD.resolve(LD.day_night_batch(self.loaded_day_night()), self.stations())
            merged = M.upsert_daily(self.tables.noise_level_d, batch, self.now)
            storage.write_parquet(merged, path)
        return self.spark.read.schema(SCHEMAS["noise_level_d"]).parquet(path)

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run (or resume) every step; returns the per-file outcomes."""
        for step in STEPS:
            getattr(self, step)()
            if step == stop_after:
                raise Interrupted(step)
        return self.status()


class FolderIngest(Ingest):
    """An ingest of the ``.xlsx`` files directly inside a landing folder.

    Where workbooks disagree, the one whose file name sorts last wins.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, landing: str, now: dt.datetime = LOAD_TIME,
                 folder: str | None = None):
        self.landing = landing
        name = F.concat(F.lit("raw/"), "file_name")
        super().__init__(spark, tables_dir, now, folder, "raw", WB.workbook_files(spark, landing).withColumn("path", name))

    def decoded(self) -> DataFrame:
        """What was read from the files, each of which is decoded once."""
        name = F.concat(F.lit("raw/"), F.element_at(F.split("file", "/"), -1))
        return storage.materialize(WB.workbook_cells(self.spark, self.landing).withColumn("file", name),
                                   self.out("decoded_cells"), reuse=True)

    def cells(self) -> DataFrame:
        return self.decoded().where("sheet is not null")

    def outcomes(self) -> DataFrame:
        """As for any ingest; files that can't be read are 'unreadable' and contribute nothing."""
        damaged = self.decoded().where("sheet is null").select("file", F.lit("unreadable").alias("damaged"))
        return (self.loads.status.join(damaged, "file", "left")
                .withColumn("status", F.coalesce("damaged", "status")).drop("damaged"))

    def report(self) -> DataFrame:
        """Outcome of each workbook, with the span of dates and the sum of levels in its hour rows."""
        read = self.loads.parsed.hours.groupBy("file").agg(
            F.min("date").alias("first_day"), F.max("date").alias("last_day"),
            F.sum("db_level").cast("decimal(18,2)").alias("level_sum"))
        return self.run().join(read, "file", "left")


def ingest_workbooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed workbook; one row per kept workbook with its outcome."""
    return Ingest(spark, tables_dir).run()


def ingest_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume (or run) the ingest of a tables directory and return the final
    readings table.  Started again after a stop, it continues from the last
    complete step and ends with the same tables as one uninterrupted run."""
    ing = Ingest(spark, tables_dir)
    ing.run()
    return ing.readings().select("station_id", "ts_utc", "db_level", "part_of_day", "src_month")


def ingest_folder(spark: SparkSession, tables_dir: str, landing: str) -> str:
    """Load a folder of workbooks onto the tables in ``tables_dir``, which stay as
    they are; returns the tables directory that holds the result."""
    ing = FolderIngest(spark, tables_dir, landing)
    ing.run()
    return ing.folder
