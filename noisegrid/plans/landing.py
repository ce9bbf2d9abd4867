"""Jobs over the landed workbooks: listing, layout, parsed rows and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noisegrid import storage
from noisegrid.operators import loads as LD
from noisegrid.operators import sheets as SH
from noisegrid.operators import stations as ST
from noisegrid.sources.tables import Tables


def landing(spark: SparkSession, tables_dir: str) -> LD.Loads:
    t = Tables(spark, tables_dir)
    return LD.Loads(t.sheet_cells, t.workbook_files)


def workbook_file_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.workbook_file_list(Tables(spark, tables_dir).workbook_files)


def clean_station_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.clean_station_names(Tables(spark, tables_dir).sheet_cells)


def _parsed(spark: SparkSession, tables_dir: str) -> SH.ParsedSheets:
    t = Tables(spark, tables_dir)
    return SH.ParsedSheets(t.sheet_cells, t.workbook_files)


def sheet_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.sheet_period(_parsed(spark, tables_dir).cells)


def sheet_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).layout.drop("hour_of_col")


def sheet_long_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).hours.drop("sheet")


def sheet_day_night_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).day_night.drop("sheet")


def ingest_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).counts()


def bad_level_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unreadable level cells, written beside the loaded data."""
    bad = SH.bad_level_cells(_parsed(spark, tables_dir).levels)
    return storage.materialize(bad, storage.run_folder(spark, "bad_level_cells") + "/quarantine")


def in_file_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing(spark, tables_dir).duplicates


def cross_file_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LD.cross_file_conflicts(landing(spark, tables_dir).hours)


def reading_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LD.reading_batch(landing(spark, tables_dir).hours)


def network_readings(cells: DataFrame, files: DataFrame, network: SH.Network) -> DataFrame:
    """Readings in the workbooks of any network; levels at times its clocks skip are written apart."""
    folder = storage.run_folder(cells.sparkSession, "network_readings")
    timed = storage.materialize(LD.timed_hours(LD.Loads(cells, files, network=network).hours, network), f"{folder}/timed_hours")
    storage.write_parquet(timed.where("ts_utc is null").drop("ts_utc"), f"{folder}/skipped_hours")
    return LD.timed_readings(timed, network)


def distinct_station_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing(spark, tables_dir).names().select("station_name")


def resolve_station_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = landing(spark, tables_dir).names()
    return ST.resolve_station(names, Tables(spark, tables_dir).stations)


def register_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the stations that loaded workbooks name and the table lacks; the
    new station table is written and returned."""
    names = landing(spark, tables_dir).names()
    out = ST.register_stations(Tables(spark, tables_dir).stations, names)
    return storage.materialize(out, storage.run_folder(spark, "register_stations") + "/stations")


def update_coordinates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = ST.update_coordinates(t.stations, t.station_coords)
    return storage.materialize(out, storage.run_folder(spark, "update_coordinates") + "/stations")
