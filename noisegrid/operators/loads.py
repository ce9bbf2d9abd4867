"""Which parsed rows of which workbooks get loaded.

A workbook is rejected whole when its parsed rows repeat a key: a
``(station_name, date, hour)`` among hour rows or a ``(station_name, d_kst)``
among day/night rows.  A workbook with no parsed rows is skipped; every other
one is loaded.  Where loaded workbooks overlap, the greatest path wins, so the
result never depends on file order.  Winners are picked with
``max(struct(file, value))`` per key: an aggregation, not a window, so it
combines map-side.  Most slots come from one workbook only and skip that.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noisegrid.functions import timeslots as TS
from noisegrid.operators.joins import dimension, fits_broadcast
from noisegrid.operators.sheets import SEOUL, Network, ParsedSheets

HOUR_KEY = ["station_name", "date", "hour"]
DAY_KEY = ["station_name", "d_kst"]
STATION_DAY = ["station_name", "date"]


def crowded_days(hours: DataFrame, day: list[str] = STATION_DAY) -> DataFrame:
    """Days on which some hour slot occurs more than once.

    A day is one small record for all its hours, so this shuffles far less than counting every
    slot. Only the hours of these days then need to be compared one by one.
    """
    return (hours.groupBy(*day).agg(F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("1 << hour")).alias("slots"))
            .where(F.col("n") > F.bit_count("slots")).select(*day).checkpoint())


def in_file_duplicate_keys(hours: DataFrame, dn: DataFrame) -> DataFrame:
    """Keys that occur more than once within one workbook, with their count."""
    day = ["file", *STATION_DAY]
    h = (hours.join(dimension(crowded_days(hours, day)), day, "left_semi").groupBy("file", *HOUR_KEY).agg(F.count(F.lit(1)).alias("n_copies"))
         .where(F.col("n_copies") > 1)
         .select("file", F.lit("hours").alias("kind"), *HOUR_KEY, "n_copies"))
    d = (dn.groupBy("file", *DAY_KEY).agg(F.count(F.lit(1)).alias("n_copies"))
         .where(F.col("n_copies") > 1)
         .select("file", F.lit("day_night").alias("kind"), "station_name",
                 F.col("d_kst").alias("date"), F.lit(None).cast("int").alias("hour"), "n_copies"))
    return h.unionByName(d)


def file_status(kept_files: DataFrame, hours: DataFrame, dn: DataFrame,
                duplicates: DataFrame) -> DataFrame:
    """Outcome per kept workbook: 'rejected' (repeated keys), 'skipped' (no
    parsed rows) or 'loaded', with its parsed row counts."""
    h = hours.groupBy("file").agg(F.count(F.lit(1)).alias("hour_rows"))
    d = dn.groupBy("file").agg(F.count(F.lit(1)).alias("day_night_rows"))
    bad = duplicates.select("file").distinct().withColumn("_dup", F.lit(True))
    f = kept_files.select(F.col("path").alias("file"))
    j = f.join(h, "file", "left").join(d, "file", "left").join(bad, "file", "left")
    hr = F.coalesce("hour_rows", F.lit(0)).cast("long")
    dr = F.coalesce("day_night_rows", F.lit(0)).cast("long")
    status = (F.when(F.col("_dup").isNotNull(), "rejected")
              .when(hr + dr == 0, "skipped").otherwise("loaded"))
    return j.select("file", status.alias("status"), hr.alias("hour_rows"), dr.alias("day_night_rows"))


def loaded_rows(rows: DataFrame, status: DataFrame) -> DataFrame:
    files = status.where(F.col("status") == "loaded").select("file")
    return rows.join(files, "file", "left_semi")


def winning_hours(hours: DataFrame) -> DataFrame:
    """Per ``(station_name, date, hour)``: the level from the greatest path.

    Days without a slot that occurs twice are taken as they are, unless there are too many others.
    """
    def won(rows: DataFrame) -> DataFrame:
        best = F.max(F.struct(F.col("file"), F.col("db_level")))
        return (rows.groupBy(*HOUR_KEY).agg(best.alias("w"))
                .select(*HOUR_KEY, F.col("w.file").alias("file"), F.col("w.db_level").alias("db_level")))

    crowded = crowded_days(hours)
    if not fits_broadcast(crowded):
        return won(hours)
    alone = hours.join(F.broadcast(crowded), STATION_DAY, "left_anti").select(*HOUR_KEY, "file", "db_level")
    return alone.unionByName(won(hours.join(F.broadcast(crowded), STATION_DAY, "left_semi")))


def cross_file_conflicts(hours: DataFrame) -> DataFrame:
    """Hour slots supplied by two or more loaded workbooks, the winning file and
    level, and how many distinct levels the files gave.

    Few workbooks supply the same slot, so their paths and levels are gathered, which needs one
    shuffle; distinct counts would multiply the rows before it.
    """
    return (hours.join(dimension(crowded_days(hours)), STATION_DAY, "left_semi").groupBy(*HOUR_KEY)
            .agg(F.size(F.collect_set("file")).cast("long").alias("n_files"),
                 F.max(F.struct(F.col("file"), F.col("db_level"))).alias("w"),
                 F.size(F.collect_set("db_level")).cast("long").alias("n_levels"))
            .where(F.col("n_files") >= 2)
            .select(*HOUR_KEY, "n_files", F.col("w.file").alias("winning_file"),
                    F.col("w.db_level").alias("winning_level"), "n_levels"))


def timed_hours(hours: DataFrame, network: Network = SEOUL) -> DataFrame:
    """Winning hour slots with ``ts_utc``, when they start; NULL if the network's clocks skip that time."""
    won = winning_hours(hours)
    if isinstance(network.zone, int):
        return won.withColumn("ts_utc", TS.slot_to_utc("date", "hour", network.zone))
    # Time zone rules are costly to apply, and all stations share the same few slots.
    slots = hours.select("date", "hour").distinct().checkpoint()
    return won.join(dimension(slots.withColumn("ts_utc", TS.slot_to_utc("date", "hour", network.zone)).checkpoint()), ["date", "hour"])


def timed_readings(timed: DataFrame, network: Network = SEOUL) -> DataFrame:
    """Slots from ``timed_hours`` as readings; levels at times that the network's clocks skip are left out."""
    return timed.where("ts_utc is not null").select(
        "station_name", "ts_utc", "file", "db_level", TS.part_of_day_for_slot("hour", network.day_slots).alias("part_of_day"),
        TS.source_month("ts_utc").alias("src_month"))


def reading_batch(hours: DataFrame, network: Network = SEOUL) -> DataFrame:
    """Winning hour slots as UTC-stamped readings, one per station and time."""
    return timed_readings(timed_hours(hours, network), network)


def skipped_hours(hours: DataFrame, network: Network) -> DataFrame:
    """Winning hour slots at times that the network's clocks skip."""
    return timed_hours(hours, network).where("ts_utc is null").drop("ts_utc")


def day_night_batch(dn: DataFrame) -> DataFrame:
    """Per ``(station_name, d_kst)``: the day/night levels from the greatest path."""
    best = F.max(F.struct(F.col("file"), F.col("laeq_day"), F.col("laeq_night")))
    return (dn.groupBy(*DAY_KEY).agg(best.alias("w"))
            .select(*DAY_KEY, F.col("w.file").alias("file"),
                    F.col("w.laeq_day").alias("laeq_day"), F.col("w.laeq_night").alias("laeq_night")))


def hourly_batch(hours: DataFrame) -> DataFrame:
    """Winning hour slots as ready-made local hourly levels."""
    w = winning_hours(hours)
    return w.select("station_name", TS.slot_to_local_hour("date", "hour").alias("ts_hour_kst"),
                    F.col("db_level").cast("decimal(6,2)").alias("laeq"))


def candidate_names(hours: DataFrame, dn: DataFrame) -> DataFrame:
    """Distinct station names of loaded rows with the smallest path naming each."""
    both = hours.select("station_name", "file").unionByName(dn.select("station_name", "file"))
    return both.groupBy("station_name").agg(F.min("file").alias("first_path"))


def resolve(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace ``station_name`` by the id of the station with exactly that name."""
    ids = stations.select(F.col("name").alias("station_name"), "station_id")
    return df.join(dimension(ids), "station_name").drop("station_name")


class Loads:
    """Parsed sheets of one landing, with per-file outcomes and loaded rows."""

    def __init__(self, cells: DataFrame, files: DataFrame, landing_dir: str = "raw",
                 network: Network = SEOUL):
        self.parsed = ParsedSheets(cells, files, landing_dir, True, network)

    @cached_property
    def duplicates(self) -> DataFrame:
        """Repeated keys, found once for the outcomes and for whoever lists them."""
        return in_file_duplicate_keys(self.parsed.hours, self.parsed.day_night).checkpoint()

    @cached_property
    def status(self) -> DataFrame:
        """One row per workbook, counted once for all that follows from it."""
        return file_status(self.parsed.kept_files, self.parsed.hours, self.parsed.day_night, self.duplicates).checkpoint()

    @cached_property
    def hours(self) -> DataFrame:
        return loaded_rows(self.parsed.hours, self.status)

    @cached_property
    def day_night(self) -> DataFrame:
        return loaded_rows(self.parsed.day_night, self.status)

    def names(self) -> DataFrame:
        return candidate_names(self.hours, self.day_night)
