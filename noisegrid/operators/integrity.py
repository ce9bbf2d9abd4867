"""Schema rules as data checks, and station retirement and renumbering.

The stored tables carry keys, references and domains that Parquet does not
enforce.  ``constraint_violations`` checks them per fact table with a grouped
key count (partially aggregated, no sort of the table), a join of only the
repeated keys back onto the rows, a broadcast lookup of station ids, and
row-level flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noisegrid.functions import timeslots as TS
from noisegrid.operators.joins import dimension

# (table, rule) pairs, in report order.
RULES = [
    ("stations", "id_unique"), ("stations", "name_not_null"), ("stations", "name_unique"),
    ("stations", "geom_not_null"),
    ("noise_reading", "key_unique"), ("noise_reading", "station_exists"),
    ("noise_reading", "part_of_day_domain"), ("noise_reading", "src_month_matches"),
    ("noise_level_h", "key_unique"), ("noise_level_h", "station_exists"), ("noise_level_h", "laeq_not_null"),
    ("noise_level_d", "key_unique"), ("noise_level_d", "station_exists"),
]

KEYS = {"noise_reading": ["station_id", "ts_utc"], "noise_level_h": ["station_id", "ts_hour_kst"],
        "noise_level_d": ["station_id", "d_kst"]}


def _repeats(keys: list[str]):
    return F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1


def _with_repeat_flag(df: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``_repeated``: the row's key occurs more than once.  Keys are
    counted by aggregation; only keys seen twice or more are joined back."""
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(*keys, F.lit(True).alias("_repeated")))
    return df.join(repeated, keys, "left")


def _station_flag(df: DataFrame, stations: DataFrame) -> DataFrame:
    ids = stations.select("station_id").distinct().withColumn("_known", F.lit(True))
    return df.join(dimension(ids), "station_id", "left")


def flagged_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table, the rows breaking at least one rule, with one boolean column
    per rule (named after the rule)."""
    st = tables["stations"]
    out = {}
    s = st.select("station_id", "name", "geom",
                  _repeats(["station_id"]).alias("id_unique"),
                  F.col("name").isNull().alias("name_not_null"),
                  (F.col("name").isNotNull()
                   & (F.count(F.lit(1)).over(Window.partitionBy("name")) > 1)).alias("name_unique"),
                  F.col("geom").isNull().alias("geom_not_null"))
    out["stations"] = s
    r = _station_flag(_with_repeat_flag(tables["noise_reading"], KEYS["noise_reading"]), st).select(
        "reading_id", "station_id", "ts_utc", "db_level", "part_of_day", "src_month",
        F.col("_repeated").isNotNull().alias("key_unique"),
        F.col("_known").isNull().alias("station_exists"),
        (F.col("part_of_day").isNotNull() & ~F.col("part_of_day").isin("day", "night")).alias("part_of_day_domain"),
        (F.col("src_month") != TS.source_month("ts_utc")).alias("src_month_matches"))
    out["noise_reading"] = r
    h = _station_flag(_with_repeat_flag(tables["noise_level_h"], KEYS["noise_level_h"]), st).select(
        "station_id", "ts_hour_kst", "n_samples", "laeq",
        F.col("_repeated").isNotNull().alias("key_unique"),
        F.col("_known").isNull().alias("station_exists"),
        F.col("laeq").isNull().alias("laeq_not_null"))
    out["noise_level_h"] = h
    d = _station_flag(_with_repeat_flag(tables["noise_level_d"], KEYS["noise_level_d"]), st).select(
        "station_id", "d_kst", "laeq_day", "laeq_night",
        F.col("_repeated").isNotNull().alias("key_unique"),
        F.col("_known").isNull().alias("station_exists"))
    out["noise_level_d"] = d
    result = {}
    for name, df in out.items():
        rules = [rule for t, rule in RULES if t == name]
        any_broken = F.lit(False)
        for rule in rules:
            any_broken = any_broken | F.coalesce(F.col(rule), F.lit(False))
        result[name] = df.where(any_broken)
    return result


def violation_counts(flagged: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule) of the fixed list, 0 included."""
    parts = []
    for name, df in flagged.items():
        rules = [rule for t, rule in RULES if t == name]
        sums = df.agg(*[F.count(F.when(F.col(rule), 1)).alias(rule) for rule in rules])
        stack = ", ".join(f"'{rule}', `{rule}`" for rule in rules)
        parts.append(sums.selectExpr(f"'{name}' AS table_name",
                                     f"stack({len(rules)}, {stack}) AS (rule, n_rows)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("n_rows").cast("long"))


def retire_stations(stations: DataFrame, readings: DataFrame, hourly: DataFrame, daily: DataFrame,
                    cutoff) -> DataFrame:
    """Outcome per station with no reading at or after ``cutoff``: 'refused'
    when it has any reading (nothing removed), else 'deleted' with the counts of
    its hourly and daily rows that go with it."""
    last = readings.groupBy("station_id").agg(F.max("ts_utc").alias("last_ts"))
    h = hourly.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_h"))
    d = daily.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_d"))
    req = (stations.select("station_id").join(last, "station_id", "left")
           .where(F.col("last_ts").isNull() | (F.col("last_ts") < cutoff)))
    refused = F.col("last_ts").isNotNull()
    return (req.join(h, "station_id", "left").join(d, "station_id", "left")
            .select("station_id", F.when(refused, "refused").otherwise("deleted").alias("outcome"),
                    F.when(refused, 0).otherwise(F.coalesce("n_h", F.lit(0))).cast("long").alias("hourly_deleted"),
                    F.when(refused, 0).otherwise(F.coalesce("n_d", F.lit(0))).cast("long").alias("daily_deleted")))


def without_stations(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(dimension(ids.select("station_id")), "station_id", "left_anti")


def rekey_plan(stations: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Dense new ids by name in binary order; a changed id blocks when the
    station has hourly or daily rows, and the change applies only if nothing blocks."""
    order = Window.orderBy(F.col("name").cast("binary"), F.col("old_id"))
    used = (hourly.select("station_id").distinct()
            .unionByName(daily.select("station_id").distinct()).distinct()
            .withColumn("_has_rollups", F.lit(True)))
    plan = (stations.select(F.col("station_id").alias("old_id"), "name")
            .withColumn("new_id", F.row_number().over(order).cast("long"))
            .join(used.withColumnRenamed("station_id", "old_id"), "old_id", "left")
            .select("old_id", "new_id",
                    ((F.col("new_id") != F.col("old_id")) & F.col("_has_rollups").isNotNull()).alias("blocking")))
    blocked = bool(plan.agg(F.max(F.col("blocking").cast("int"))).first()[0] or 0)
    return plan.select("old_id", "new_id", "blocking", F.lit(not blocked).alias("applied"))


def apply_rekey(df: DataFrame, plan: DataFrame, id_col: str = "station_id") -> DataFrame:
    m = plan.select(F.col("old_id").alias(id_col), F.col("new_id").alias("_new"))
    cols = [F.coalesce(F.col("_new"), F.col(id_col)).alias(id_col) if c == id_col else F.col(c)
            for c in df.columns]
    return df.join(dimension(m), id_col, "left").select(*cols)
