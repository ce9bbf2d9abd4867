"""Parsing landed workbook sheets from the cell table.

Input is the cell table ``(file, sheet, row_idx, col_idx, value)``: one row per
non-empty cell of every sheet of every workbook.  Publishers lay sheets out
loosely, so each sheet's layout is discovered from its own header row:

* the header is the first of the top 30 rows with a cell containing ``측정일``
  ("date measured"); a sheet without one yields nothing;
* the date column is the first header cell containing ``측정`` or ``시간``, else
  column 0;
* hour columns are the other header cells holding a plain number that rounds
  (half to even) into 1..24, so ``7`` and ``7.0`` count and ``7시`` does not;
* the day and night columns are the first present of ``낮, day, Day, DAY`` and
  of ``밤, night, Night, NIGHT``.

Everything is relational: the layout is an aggregation over header cells (one
row per sheet), checkpointed, size-checked and broadcast back onto the cells.
Data rows are the cells of the date column that parse as dates.  All sheets of all files are
parsed in one job, and no group is larger than one sheet row or header.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noisegrid.functions import levels as L
from noisegrid.functions import timeslots as TS
from noisegrid.operators.joins import dimension

HEADER_SEARCH_ROWS = 30
# Day and night column headers, in order of priority.
DAY_HEADERS = ["낮", "day", "Day", "DAY"]
NIGHT_HEADERS = ["밤", "night", "Night", "NIGHT"]
# "YYYY년 M월" (year, month) as written in sheet titles.
PERIOD_PATTERN = r"(?U)([0-9]{4})\s*년\s*([0-9]{1,2})\s*월"
# Accepted date cells: YYYY-MM-DD, YYYY-MM-DD 00:00:00, YYYY.MM.DD, YYYY/MM/DD.
DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?|[0-9]{4}\.[0-9]{2}\.[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})$"

SHEET = ["file", "sheet"]


@dataclass(frozen=True)
class Network:
    """How a network writes its workbooks, and which clock its hour slots follow."""

    header_marker: str = "측정일"  # marks the header row
    date_markers: tuple[str, ...] = ("측정", "시간")  # any of them marks the date column
    suffix: str = "(시간별)"  # "hourly", removed from sheet names
    day_slots: tuple[int, int] = TS.DAY_SLOTS
    zone: TS.Zone = TS.LOCAL_UTC_OFFSET_HOURS


SEOUL = Network()


def workbook_file_list(files: DataFrame, landing_dir: str = "raw") -> DataFrame:
    """Workbooks an ingest reads: directly inside ``landing_dir`` (no subfolder),
    ending in ``.xlsx`` (case matters) and not an office lock file (``~$``)."""
    direct = F.col("path").rlike(f"(^|/){landing_dir}/[^/]+$")
    keep = (direct & F.col("file_name").endswith(".xlsx")
            & ~F.col("file_name").startswith("~$"))
    return files.where(keep).select("path", "file_name", "modified_at")


def cells_of(cells: DataFrame, kept_files: DataFrame) -> DataFrame:
    """Cells of the kept workbooks only."""
    paths = kept_files.select(F.col("path").alias("file"))
    return cells.join(dimension(paths), "file", "left_semi")


def station_name(sheet, suffix: str = SEOUL.suffix) -> F.Column:
    """Sheet name to station name: every ``suffix`` removed, then white
    space (Unicode spaces included) stripped from both ends."""
    col = F.col(sheet) if isinstance(sheet, str) else sheet
    return L.strip_edges(F.replace(col, F.lit(suffix), F.lit("")))


def clean_station_names(cells: DataFrame) -> DataFrame:
    return cells.select("sheet").distinct().select("sheet", station_name("sheet").alias("station_name"))


def sheet_list(cells: DataFrame) -> DataFrame:
    return cells.select(*SHEET).distinct()


def sheet_period(cells: DataFrame) -> DataFrame:
    """Year and month a sheet says it covers: the first qualifying title match,
    visiting cells by column, then row; a month outside 1..12 is passed over."""
    v = F.col("value")
    found = (cells.where(v.isNotNull() & v.contains("년"))
             .select(*SHEET, "col_idx", "row_idx",
                     F.regexp_extract(v, PERIOD_PATTERN, 1).alias("y"),
                     F.regexp_extract(v, PERIOD_PATTERN, 2).alias("m"))
             .where(F.col("y") != "")
             .select(*SHEET, "col_idx", "row_idx", F.col("y").cast("int").alias("year"),
                     F.col("m").cast("int").alias("month"))
             .where(F.col("month").between(1, 12))
             .groupBy(*SHEET)
             .agg(F.min(F.struct("col_idx", "row_idx", "year", "month")).alias("p")))
    return (sheet_list(cells).join(found, SHEET, "left")
            .select(*SHEET, F.col("p.year").alias("year"), F.col("p.month").alias("month")))


def sheet_layout(cells: DataFrame, network: Network = SEOUL) -> DataFrame:
    """Header row, date column, hour columns and day/night columns of each sheet.

    Besides the published columns it carries ``hour_of_col``, a map from
    column index to hour slot, used to place level cells without another join.
    """
    v = F.col("value")
    in_header = F.col("row_idx") < HEADER_SEARCH_ROWS
    # The cells are read twice, once for the header rows and once for what these hold. Most sheets
    # of a network have theirs in the same few rows, so the second time few cells are looked at.
    sheets = cells.groupBy(*SHEET).agg(F.min(F.when(in_header & v.contains(network.header_marker), F.col("row_idx"))).alias("header_row")).checkpoint()
    header_rows = [r[0] for r in sheets.where("header_row is not null").select("header_row").distinct().collect()]
    header_cells = (cells.where(F.col("row_idx").isin(header_rows)).join(dimension(sheets.where("header_row is not null")), SHEET)
                    .where(F.col("row_idx") == F.col("header_row")))

    is_date_label = reduce(or_, (v.contains(marker) for marker in network.date_markers))
    day_rank = F.array_position(F.array(*[F.lit(x) for x in DAY_HEADERS]), v)
    night_rank = F.array_position(F.array(*[F.lit(x) for x in NIGHT_HEADERS]), v)
    hour = L.half_even_number(v)
    found = (header_cells.select(*SHEET, "col_idx", is_date_label.alias("dated"),
                                 F.when(hour.between(1, 24), F.struct("col_idx", hour.cast("int").alias("hour"))).alias("slot"),
                                 F.when(day_rank > 0, F.struct(day_rank.alias("r"), F.col("col_idx").alias("c"))).alias("day"),
                                 F.when(night_rank > 0, F.struct(night_rank.alias("r"), F.col("col_idx").alias("c"))).alias("night"))
             .groupBy(*SHEET)
             .agg(F.coalesce(F.min(F.when(F.col("dated"), F.col("col_idx"))), F.lit(0)).alias("date_col"),
                  F.collect_list("slot").alias("slots"), F.min("day").alias("day"), F.min("night").alias("night"))
             .withColumn("slots", F.filter("slots", lambda s: s["col_idx"] != F.col("date_col"))))
    return (sheets.join(found, SHEET, "left")
            .select(*SHEET, "header_row", "date_col", F.array_sort(F.array_distinct("slots.hour")).alias("hours"),
                    F.col("day.c").alias("day_col"), F.col("night.c").alias("night_col"),
                    F.map_from_entries("slots").alias("hour_of_col")))


def parse_date_cell(value) -> F.Column:
    """A data row's date, from one of the accepted spellings; NULL otherwise."""
    t = L.strip_edges(value)
    iso = F.regexp_replace(F.substring(t, 1, 10), r"[./]", "-")
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def level_cells(cells: DataFrame, layout: DataFrame, network: Network = SEOUL) -> DataFrame:
    """Cells of hour, day and night columns on data rows, with their role.

    Columns: file, sheet, station_name, row_idx, col_idx, value, date, hour (slot, or NULL),
    role ('hour', 'day' or 'night'), day_col, night_col, level (parsed or NULL).

    A data row is one whose date cell parses. The cells are read once, and each row's date is
    spread over its cells. Meanwhile a number stands for the sheet and its file, whose long
    names would otherwise be most of what is shuffled and sorted. Levels are parsed before, so
    that the text of a cell is shuffled only for those who ask for it.
    """
    sheets = dimension(layout.where(F.col("header_row").isNotNull())
                       .select(*SHEET, station_name("sheet", network.suffix).alias("station_name"),
                               "header_row", "date_col", "day_col", "night_col", "hour_of_col",
                               F.monotonically_increasing_id().alias("sheet_no")).checkpoint())
    hour = F.element_at(F.col("hour_of_col"), F.col("col_idx"))
    role = (F.when(hour.isNotNull(), F.lit("hour"))
            .when(F.col("col_idx") == F.col("day_col"), F.lit("day"))
            .when(F.col("col_idx") == F.col("night_col"), F.lit("night")))
    # Only cells of the date column are parsed as dates.
    date = parse_date_cell(F.when(F.col("col_idx") == F.col("date_col"), F.col("value")))
    level = L.parse_level(F.when(role.isNotNull(), F.col("value")), L.ROLLUP_LEVEL)
    marked = (cells.join(sheets, SHEET).where(F.col("row_idx") > F.col("header_row"))
              .where(role.isNotNull() | (F.col("col_idx") == F.col("date_col")))
              .select("sheet_no", "row_idx", "col_idx", "value", hour.alias("hour"), role.alias("role"), date.alias("date"), level.alias("level")))
    dates = F.collect_list("date").over(Window.partitionBy("sheet_no", "row_idx"))
    dated = (marked.withColumn("dates", dates).where(F.col("role").isNotNull())
             .withColumn("date", F.explode("dates")).drop("dates"))
    return (dated.join(sheets.select("sheet_no", *SHEET, "station_name", "day_col", "night_col"), "sheet_no")
            .select(*SHEET, "station_name", "row_idx", "col_idx", "value", "day_col", "night_col", "hour", "role", "date", "level"))


def long_hours(levels: DataFrame) -> DataFrame:
    """One level per station, date and hour slot, from the hour columns.
    Repeats are kept."""
    return (levels.where((F.col("role") == "hour") & F.col("level").isNotNull())
            .select("file", "station_name", "date", "hour",
                    F.col("level").try_cast(L.READING_LEVEL).alias("db_level"), "sheet")
            .where(F.col("db_level").isNotNull()))


def day_night(levels: DataFrame) -> DataFrame:
    """Published day and night levels per data row, for sheets with both columns;
    a row missing or failing either value gives nothing.  Repeats are kept."""
    dn = levels.where(F.col("role").isin("day", "night")
                      & F.col("day_col").isNotNull() & F.col("night_col").isNotNull())
    per_row = (dn.groupBy(*SHEET, "station_name", "row_idx", "date")
               .agg(F.max(F.when(F.col("role") == "day", F.col("level"))).alias("laeq_day"),
                    F.max(F.when(F.col("role") == "night", F.col("level"))).alias("laeq_night")))
    return (per_row.where(F.col("laeq_day").isNotNull() & F.col("laeq_night").isNotNull())
            .select("file", "station_name", F.col("date").alias("d_kst"),
                    "laeq_day", "laeq_night", "sheet"))


def bad_level_cells(levels: DataFrame) -> DataFrame:
    """Level cells on data rows that give no stored level, with a reason."""
    blank = F.col("value").isNull() | (L.strip_edges(F.col("value")) == "")
    too_high = (F.col("role") == "hour") & F.col("level").try_cast(L.READING_LEVEL).isNull()
    return (levels.where(F.col("level").isNull() | too_high)
            .select("file", "sheet", "row_idx", "col_idx", "value",
                    F.when(blank, "empty").otherwise("not_a_number").alias("reason")))


def ingest_counts(sheets: DataFrame, hours: DataFrame, dn: DataFrame) -> DataFrame:
    """Parsed hour rows and day/night rows per sheet (0 when none); repeats count."""
    h = hours.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("hour_rows"))
    d = dn.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("day_night_rows"))
    return (sheets.join(h, SHEET, "left").join(d, SHEET, "left")
            .select(*SHEET, F.coalesce("hour_rows", F.lit(0)).cast("long").alias("hour_rows"),
                    F.coalesce("day_night_rows", F.lit(0)).cast("long").alias("day_night_rows")))


class ParsedSheets:
    """All parse results of one set of landed workbooks, built once and shared.

    ``cells`` is the full cell table and ``files`` the landing-folder listing.
    The layout (one row per sheet) is checkpointed as soon as it is known, so
    the cell table is not re-read for it by every later step.  With ``reuse``,
    the parsed levels are written to Parquet, for callers that derive several
    results (row counts, batches, names) from them: each reads only the columns
    that it needs.  ``levels`` then has no cells without a level, nor their text.
    """

    def __init__(self, cells: DataFrame, files: DataFrame, landing_dir: str = "raw",
                 reuse: bool = False, network: Network = SEOUL):
        from noisegrid import storage
        storage.workspace(cells.sparkSession)
        self.kept_files = workbook_file_list(files, landing_dir)
        self.cells = cells_of(cells, self.kept_files)
        self.layout = sheet_layout(self.cells, network).checkpoint()
        self.levels = level_cells(self.cells, self.layout, network)
        if reuse:
            self.levels = storage.materialize(self.levels.where("level is not null").drop("col_idx", "value"),
                                              storage.run_folder(cells.sparkSession, "parsed_levels"))
        self.hours = long_hours(self.levels)
        self.day_night = day_night(self.levels)

    def counts(self) -> DataFrame:
        return ingest_counts(sheet_list(self.cells), self.hours, self.day_night)
