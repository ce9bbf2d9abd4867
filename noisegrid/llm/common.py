"""Steps that several operators share: saved intermediates, blocks and connected components."""

from __future__ import annotations

import gc
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noisegrid.storage import materialize, run_folder


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and go on from the written rows.

    The folder is the one named by ``spark.checkpoint.dir``, which all executors share,
    so later steps survive the loss of any of them. Spark deletes the shuffle files behind
    the written rows once the driver collects its garbage, so that is done at once: disks
    then hold one step's files, not those of the whole job. A session without that setting runs
    on one machine and gets a folder of its own.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(
            df.sparkSession.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="llm-"))
    out = df.checkpoint()
    _drop_shuffles(df)
    return out


def saved_as_files(df: DataFrame) -> DataFrame:
    """Like :func:`saved`, but Spark forgets how the rows were dealt out.

    A join on these rows then shuffles both of its sides, which lets Spark split a key that
    holds a large share of the other side's rows over several tasks.
    """
    out = materialize(df, run_folder(df.sparkSession, "rows"))
    _drop_shuffles(df)
    return out


def _drop_shuffles(df: DataFrame) -> None:
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()


def in_blocks(df: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Split each group into blocks and give every pair of blocks a task of its own.

    Returns ``df`` with ``part`` (this row's block) and ``low``, ``high`` (the pair of
    blocks a copy of the row goes to). Two rows of a group meet in exactly one pair if
    their blocks differ, and in the pair (block, block) if they share one. Groups of up
    to ``block_rows`` rows stay whole, so nothing is repeated for them. ``member`` spreads
    the rows of a group over its blocks.
    """
    sizes = df.groupBy(group).count().select(
        F.col(group), F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64(member, F.lit(7)), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    return (df.join(sizes, group)
            .withColumn("part", part)
            .withColumn("other", other)
            .withColumn("low", F.least("part", "other"))
            .withColumn("high", F.greatest("part", "other"))
            .drop("other", "blocks"))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose edges are the rows (a, b) of ``links``.

    Returns (node, root), one row per node that has a link; nodes of one component share
    ``root``, which is one of them. Each pass points every node at the neighbour that comes
    first in a random order and merges the two, which leaves a fixed share of the nodes on
    average, whatever the shape of the graph. All tables stay distributed.
    """
    edges = saved(links.select("a", "b").where("a <> b").distinct())
    passes: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda c, n=len(passes): F.struct(F.xxhash64(c, F.lit(n)).alias("at"), F.col(c).alias("id"))
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = saved(
            both.groupBy("a").agg(F.min(order("b")).alias("first"))
            .select(F.col("a").alias("node"),
                    F.least("first", order("a"))["id"].alias("root")))
        passes.append(parents)
        left = parents.select(F.col("node").alias("a"), F.col("root").alias("left"))
        right = parents.select(F.col("node").alias("b"), F.col("root").alias("right"))
        edges = saved(edges.join(left, "a").join(right, "b")
                      .where("left <> right")
                      .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b"))
                      .distinct())
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = passes.pop()
    while passes:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = passes.pop().join(later, "root", "left").select(
            "node", F.coalesce("last", "root").alias("root"))
    return roots
