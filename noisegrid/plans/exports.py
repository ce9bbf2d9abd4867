"""Per-station reports: readings, hourly levels, daily levels and peaks.

Each report is written as one output folder per station (``name=<station>``),
rows in time order.  Rows are range-partitioned on (name, time) before the
write, so a station with a large share of the rows is split over many tasks
and files instead of one; files of a station are written in key order.  A
station without rows still gets an output: an empty file that carries the
report's columns.

``csv_reports`` writes the same reports as CSV, and ``station_workbooks`` encodes
them as spreadsheet workbooks, one per report and station, with a header row and
a new sheet at Excel's row limit.
Parts of sheets are built in parallel and compressed, then packed per station, part by part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noisegrid import storage
from noisegrid.operators import peaks as P
from noisegrid.operators import stations as ST
from noisegrid.operators.joins import dimension
from noisegrid.shipping import ship_package
from noisegrid.sinks import xlsx
from noisegrid.sources import workbooks as WB
from noisegrid.sources.tables import Tables

REPORTS = {
    "readings": (["name", "ts_utc", "db_level", "part_of_day", "src_month"], ["ts_utc"]),
    "hourly": (["name", "ts_hour_kst", "n_samples", "laeq"], ["ts_hour_kst"]),
    "daily": (["name", "d_kst", "laeq_day", "laeq_night"], ["d_kst"]),
    "peaks": (["name", "date", "hour", "laeq", "peak_type"], ["peak_type", "date"]),
}


def _named(df: DataFrame, stations: DataFrame) -> DataFrame:
    return df.join(dimension(stations.select("station_id", "name")), "station_id")


def readings_report(t: Tables) -> DataFrame:
    r = _named(t.noise_reading, t.stations)
    return r.select("name", _utc_wall_time("ts_utc").alias("ts_utc"), "db_level", "part_of_day", "src_month")


def _utc_wall_time(c: str):
    """UTC wall time of an instant as ``timestamp_ntz``, whatever the session zone."""
    micros = F.unix_micros(F.col(c))
    day = ((micros - F.pmod(micros, F.lit(86_400_000_000))) / F.lit(86_400_000_000)).cast("int")
    within = F.pmod(micros, F.lit(86_400_000_000))
    return F.timestamp_add("MICROSECOND", within, F.date_from_unix_date(day).cast("timestamp_ntz"))


def hourly_report(t: Tables) -> DataFrame:
    return _named(t.noise_level_h, t.stations).select("name", "ts_hour_kst", "n_samples", "laeq")


def daily_report(t: Tables) -> DataFrame:
    return _named(t.noise_level_d, t.stations).select("name", "d_kst", "laeq_day", "laeq_night")


def peaks_report(t: Tables) -> DataFrame:
    report = P.peak_report(P.hourly_slice(t.noise_level_h))
    return _named(report, t.stations).select(
        "name", F.col("d_kst").alias("date"), F.col("hour_kst").alias("hour"), "laeq",
        F.col("kind").alias("peak_type"))


BUILDERS = {"readings": readings_report, "hourly": hourly_report, "daily": daily_report, "peaks": peaks_report}


def write_station_outputs(report: DataFrame, stations: DataFrame, path: str, order: list[str]) -> None:
    """One Parquet folder per station name, rows in ``order`` within it."""
    spark = report.sparkSession
    laid_out = report.repartitionByRange("name", *order).sortWithinPartitions("name", *order)
    storage.write_parquet(laid_out, path, ["name"])
    # Stations without rows: a copy of one empty file that still carries the columns.
    data_schema = T.StructType([f for f in report.schema.fields if f.name != "name"])
    storage.write_parquet(spark.createDataFrame([], data_schema).coalesce(1), f"{path}-without-rows")
    for row in stations.select("name").distinct().toLocalIterator():
        folder = f"{path}/name={_escape(row['name'])}"
        if not storage.exists(spark, folder):
            storage.copy_folder(spark, f"{path}-without-rows", folder)


def _escape(value: str) -> str:
    """Partition folder name for a value, as Spark writes it."""
    out = []
    for ch in value:
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20:
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out)


def read_station_outputs(spark: SparkSession, path: str, report: DataFrame) -> DataFrame:
    schema = T.StructType([f for f in report.schema.fields if f.name != "name"] +
                          [T.StructField("name", T.StringType())])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*report.columns)


def export(t: Tables, kind: str, folder: str | None = None) -> DataFrame:
    cols, order = REPORTS[kind]
    report = BUILDERS[kind](t).select(*cols)
    path = (folder or storage.run_folder(t.spark, f"export_{kind}")) + f"/{kind}"
    write_station_outputs(report, t.stations, path, order)
    return read_station_outputs(t.spark, path, report)


def export_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export(Tables(spark, tables_dir), "readings")


def export_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export(Tables(spark, tables_dir), "hourly")


def export_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export(Tables(spark, tables_dir), "daily")


def export_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export(Tables(spark, tables_dir), "peaks")


def report_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four reports from the same table snapshot, with data-row counts per
    report and station (0 for a station without rows)."""
    folder = storage.run_folder(spark, "report_exports")
    t = Tables(spark, tables_dir)
    counts = []
    for kind in REPORTS:
        out = export(t, kind, folder)
        n = out.groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(t.stations.select("name").distinct().join(n, "name", "left")
                      .select(F.lit(kind).alias("report"), "name",
                              F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return storage.materialize(result.coalesce(1), f"{folder}/counts")


# -- CSV -----------------------------------------------------------------------

def _time_text(c: str, always_micros: bool):
    """A zoneless time as text, with six decimals or, if allowed, none for whole seconds."""
    text = F.col(c).cast("string")
    whole = F.concat(text, F.lit(".000000")) if always_micros else text
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(whole)


def csv_record(report: DataFrame, columns: list[str]):
    """A row as one CSV record: null is nothing, empty text a pair of quotes."""
    fields = []
    for c in columns:
        kind = report.schema[c].dataType
        text = _time_text(c, True) if isinstance(kind, T.TimestampNTZType) else F.col(c).cast("string")
        if isinstance(kind, T.StringType):
            quoted = F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
            text = F.when((F.col(c) == "") | F.col(c).rlike('[,"\\r\\n]'), quoted).otherwise(text)
        fields += [F.lit(","), F.coalesce(text, F.lit(""))]
    return F.concat(*fields[1:])


def _headed(header: str):
    """Puts ``header`` before the first record of each station in a task's sorted rows.
    Rows without a record only make sure that their station gets a header."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place = None, 0
        for batch in batches:
            names, places, out = [], [], []
            for name, record in zip(batch["name"].to_pylist(), batch["record"].to_pylist()):
                for line in ([header] if name != last else []) + ([record] if record is not None else []):
                    names.append(name)
                    places.append(place)
                    out.append(line)
                    place += 1
                last = name
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(places, pa.int64()), pa.array(out, pa.string())],
                ["name", "place", "line"])
    return lines


def write_csv_outputs(records: DataFrame, stations: DataFrame, path: str, order: list[str], header: str) -> None:
    """One folder of CSV files per station name. Every file starts with ``header``, and the
    files of a station follow each other in ``order``."""
    rows = records.unionByName(stations.select("name").distinct(), allowMissingColumns=True)
    laid_out = rows.repartitionByRange("name", *order).sortWithinPartitions("name", *order)
    lines = laid_out.select("name", "record").mapInArrow(_headed(header), "name string, place long, line string")
    # A name that can't be null spares Spark a sort of its own, which would not keep the places.
    (lines.withColumn("name", F.coalesce("name", F.lit(""))).sortWithinPartitions("name", "place")
     .select("name", "line").write.mode("overwrite").partitionBy("name").text(path))


def csv_reports(t: Tables, folder: str) -> DataFrame:
    """All four reports as CSV files ``<folder>/<report>/name=<station>/``, from one snapshot.

    Returns one row per data record: ``report``, ``name`` and ``record``."""
    out = None
    for kind, (cols, order) in REPORTS.items():
        report, columns = BUILDERS[kind](t).select(*cols), [c for c in cols if c != "name"]
        records = report.select("name", *order, csv_record(report, columns).alias("record"))
        write_csv_outputs(records, t.stations, f"{folder}/{kind}", order, ",".join(columns))
        part = records.select(F.lit(kind).alias("report"), "name", "record")
        out = part if out is None else out.unionByName(part)
    return out


def csv_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_reports(Tables(spark, tables_dir), storage.run_folder(spark, "csv_reports"))


# -- workbooks -----------------------------------------------------------------

# Row digests are summed modulo this prime, so the sum cannot overflow.
DIGEST_MOD = 2_147_483_647
SHEET_PARTS = "report string, name string, sheet_no long, part long, n_rows long, xml binary"
ROWS_PER_PART = 1 << 15
WORKBOOKS = "report string, name string, n_rows long, n_sheets int, content binary"


def _ranked(report: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Rows numbered from 0 within each station in ``order``, without putting a
    station in one task: rows are written in ranges of (station, order), numbered
    within each range, and moved on by the sizes of the station's earlier ranges."""
    laid_out = report.repartitionByRange("name", *order).withColumn("_range", F.spark_partition_id())
    laid_out = storage.materialize(laid_out, folder)
    earlier = Window.partitionBy("name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = (laid_out.groupBy("name", "_range").count()
             .select("name", "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first")))
    within = F.row_number().over(Window.partitionBy("name", "_range").orderBy(*order))
    return laid_out.join(first, ["name", "_range"]).withColumn("_rank", F.col("_first") + within - 1)


def _plain(v, integral: bool):
    if v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if integral:
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _part_builder(columns: list[str], integral: set[str], kind: str, size: int):
    """Builds the compressed xml of ``size`` neighbouring rows of a sheet."""
    def build(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        name, sheet, part = key
        pdf = pdf[pdf["_rank"].notna()].sort_values("_rank")
        flags = [c in integral for c in columns]
        rows = (tuple(_plain(v, f) for v, f in zip(r, flags))
                for r in pdf[columns].itertuples(index=False, name=None))
        xml = xlsx.rows_xml(rows, 2 + int(part) * size)
        return pd.DataFrame({"report": [kind], "name": [name], "sheet_no": [int(sheet)], "part": [int(part)],
                             "n_rows": [len(pdf)], "xml": [zlib.compress(xml)]})
    return build


def _packer(columns: list[str]):
    """Packs the parts of a station's sheets; only one is unpacked at a time."""
    def sheet(parts: pd.Series) -> Iterator[bytes]:
        yield xlsx.SHEET_START + xlsx.rows_xml([columns])
        for part in parts:
            yield zlib.decompress(part)
        yield xlsx.SHEET_END

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        found = pdf.sort_values(["sheet_no", "part"]).groupby("sheet_no")["xml"]
        sheets = [(f"Sheet{i}", sheet(parts)) for i, (_, parts) in enumerate(found, 1)]
        return pd.DataFrame({"report": [pdf["report"].iloc[0]], "name": [pdf["name"].iloc[0]],
                             "n_rows": [int(pdf["n_rows"].sum())], "n_sheets": [len(sheets)],
                             "content": [xlsx.pack(sheets)]})
    return pack


def workbooks_of(report: DataFrame, stations: DataFrame, kind: str, order: list[str], folder: str) -> DataFrame:
    """One workbook per station of ``stations`` for a report; ``folder`` takes its numbered rows."""
    ship_package(report.sparkSession)
    columns = [c for c in report.columns if c != "name"]
    ranked = _ranked(report, order, folder).withColumn("_sheet", F.floor(F.col("_rank") / F.lit(xlsx.MAX_DATA_ROWS)))
    empty = (stations.select("name").distinct().join(report.select("name").distinct(), "name", "left_anti")
             .select("name", *[F.lit(None).cast(report.schema[c].dataType).alias(c) for c in columns],
                     F.lit(None).cast("long").alias("_rank"), F.lit(0).cast("long").alias("_sheet")))
    rows = ranked.select("name", *columns, "_rank", "_sheet").unionByName(empty)
    integral = {c for c in columns if isinstance(report.schema[c].dataType, (T.IntegerType, T.LongType))}
    part = F.coalesce(F.floor(F.col("_rank") % F.lit(xlsx.MAX_DATA_ROWS) / F.lit(ROWS_PER_PART)), F.lit(0)).alias("_part")
    parts = rows.groupBy("name", "_sheet", part).applyInPandas(_part_builder(columns, integral, kind, ROWS_PER_PART), SHEET_PARTS)
    return parts.groupBy("report", "name").applyInPandas(_packer(columns), WORKBOOKS)


def _write_files(pdf_iter, folder: str):
    import pyarrow.fs as pafs
    for pdf in pdf_iter:
        fs, root = pafs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))
        for report, name, content in zip(pdf["report"], pdf["name"], pdf["content"]):
            fs.create_dir(f"{root}/{report}", recursive=True)
            with fs.open_output_stream(f"{root}/{report}/{_escape(name)}.xlsx") as out:
                out.write(bytes(content))
        yield pdf[["report", "name"]]


def station_workbooks(t: Tables, folder: str) -> DataFrame:
    """Workbooks of all four reports, kept as a table and written as files
    ``<folder>/files/<report>/<station>.xlsx`` by the executors."""
    books = None
    for kind, (cols, order) in REPORTS.items():
        b = workbooks_of(BUILDERS[kind](t).select(*cols), t.stations, kind, order, f"{folder}/rows/{kind}")
        books = b if books is None else books.unionByName(b)
    table = storage.materialize(books, f"{folder}/workbooks")
    files = f"{folder}/files"
    table.mapInPandas(lambda it: _write_files(it, files), "report string, name string").count()
    return table


def station_workbooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_workbooks(Tables(spark, tables_dir), storage.run_folder(spark, "station_workbooks"))


def workbook_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the station workbooks, read the files back, and compare each with
    the report it encodes: row counts and an order-insensitive digest of the
    rows (as text), per report and station."""
    folder = storage.run_folder(spark, "workbook_roundtrip")
    t = Tables(spark, tables_dir)
    books = station_workbooks(t, folder)
    read = []
    for kind, (cols, _) in REPORTS.items():
        cells = WB.workbook_cells(spark, f"{folder}/files/{kind}")
        data = cells.where(F.col("row_idx") > 0)
        width = len(cols) - 1
        by_col = F.map_from_entries(F.collect_list(F.struct("col_idx", "value")))
        rows = (data.groupBy("file", "sheet", "row_idx").agg(by_col.alias("cells"))
                .select("file", F.concat_ws("|", F.transform(
                    F.sequence(F.lit(0), F.lit(width - 1)),
                    lambda i: F.coalesce(F.element_at(F.col("cells"), i), F.lit("")))).alias("text")))
        got = (rows.groupBy("file").agg(F.count(F.lit(1)).alias("n_read"),
                                        F.sum(F.pmod(F.xxhash64("text"), F.lit(DIGEST_MOD))).alias("h_read")))
        report = BUILDERS[kind](t).select(*cols)
        text = F.concat_ws("|", *[F.coalesce(_cell_text(report, c), F.lit("")) for c in cols if c != "name"])
        want = (report.groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.sum(F.pmod(F.xxhash64(text), F.lit(DIGEST_MOD))).alias("h_rows")))
        file_name = F.regexp_extract("file", r"([^/]*)\.xlsx$", 1)
        got = got.withColumn("name", F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))))
        names = books.where(F.col("report") == kind).select("name")
        cmp = (names.join(got, "name", "left").join(want, "name", "left")
               .select(F.lit(kind).alias("report"), "name",
                       F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                       F.coalesce("n_read", F.lit(0)).alias("n_read"),
                       ((F.coalesce("n_rows", F.lit(0)) == F.coalesce("n_read", F.lit(0)))
                        & F.coalesce(F.col("h_rows") == F.col("h_read"), F.lit(True))).alias("equal")))
        read.append(cmp)
    out = read[0]
    for r in read[1:]:
        out = out.unionByName(r)
    return out


def _cell_text(report: DataFrame, c: str):
    """A value as the workbook writes it: timestamps in ISO form with
    microseconds only when there are any."""
    dtype = report.schema[c].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return _time_text(c, False)
    return F.col(c).cast("string")


def station_map_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data behind the level map, one row per placed station; the centre and
    the marker and heat layers are written beside it."""
    t = Tables(spark, tables_dir)
    folder = storage.run_folder(spark, "station_map_data")
    summary = storage.materialize(ST.station_summary(t.stations, t.noise_level_d), f"{folder}/summary")
    storage.write_parquet(ST.map_center(t.stations), f"{folder}/center")
    storage.write_parquet(ST.marker_layer(summary), f"{folder}/markers")
    storage.write_parquet(ST.heat_points(t.stations), f"{folder}/heat")
    return ST.station_map_data(summary)
