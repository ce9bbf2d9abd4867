"""Exact top-k search by inner product, as a join over Voronoi cells.

Vectors are grouped by their nearest pivot. A cell is summed up by its size and radius, from
which the best and the worst score that a query can reach there follow. A query is sent only
to cells that may hold one of its ``k`` best, and each cell is searched on its own, large
ones in parts. Pivots only decide how much work is saved; the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noisegrid.llm.common import saved

BLOCK_ROWS = 4096
MOST_PIVOTS = 256


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def _best(data: pa.Table, queries: pa.Table, k: int, size: int) -> pa.Table:
    """The k best rows of one part of a cell for each query; ties go to the smaller id."""
    none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    if not len(data) or not len(queries):
        return none
    data = data.sort_by("vec_id")
    ids, asked = data["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    x, q = _matrix(data["vector"], size), _matrix(queries["vector"], size)
    whole = size * np.abs(x).max() * np.abs(q).max() < 2 ** 53  # else doubles would round
    score = (q @ x.T).astype(np.int64) if whole else q.astype(np.int64) @ x.astype(np.int64).T
    score[asked[:, None] == ids] = np.iinfo(np.int64).min
    top = np.argsort(~score, axis=1, kind="stable")[:, :k]
    found = np.take_along_axis(score, top, 1)
    row, at = np.nonzero(ids[top] != asked[:, None])
    return pa.table({"query_id": asked[row], "vec_id": ids[top[row, at]], "score": found[row, at]})


def top_k(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row whose vec_id ``every`` divides.

    Components are taken as floor(scale * x), so scores are whole numbers. Reads ``vec_id``
    and ``embedding``. Vectors that are null, empty or hold null or non-finite components take
    no part, nor do rows without vec_id; of rows that repeat a vec_id the smallest vector
    counts; vectors of a length other than the most common one take no part.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    vec_id, and a query with fewer partners has fewer rows.
    """
    value = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where("vec_id is not null and size(embedding) > 0").where(usable)
            .select(F.col("vec_id").cast("long"), value.alias("value"))
            .groupBy("vec_id").agg(F.min("value").alias("value")))
    rows = saved(rows)
    sizes = rows.groupBy(F.size("value").alias("size")).count().orderBy(F.desc("count"), "size").first()
    spark = rows.sparkSession
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size, total = sizes["size"], sizes["count"]
    rows = rows.where(F.size("value") == size)
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MOST_PIVOTS, 1 + int(total ** 0.5) // 8)).collect()
    pivots = np.array([r.value for r in chosen])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["value"].flatten().to_numpy().reshape(-1, size)
            away = np.sqrt(np.maximum(0, (x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1)))
            cell = away.argmin(1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "cell": cell.astype(np.int32), "away": np.linalg.norm(x - pivots[cell], axis=1),
                "vector": pa.array([v.tobytes() for v in x], pa.binary())})

    data = saved(rows.mapInArrow(grouped, "vec_id long, cell int, away double, vector binary"))
    cells = data.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).orderBy("cell").collect()
    own, n, radius = (np.array([c[i] for c in cells]) for i in range(3))
    parts = -(-n // BLOCK_ROWS)
    queries = data.where(F.col("vec_id") % every == 0)
    query_parts = max(1, -(-queries.count() // BLOCK_ROWS))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = _matrix(batch["vector"], size)
            middle, spread = q @ pivots[own].T, np.linalg.norm(q, axis=1)[:, None] * radius * (1 + 1e-9) + 1e-6
            worst = np.argsort(spread - middle, axis=1)  # from the cell with the highest sure score
            enough = (np.cumsum(n[worst], axis=1) > k).argmax(1)  # one row may be the query itself
            sure = np.take_along_axis(middle - spread, worst, 1)[np.arange(len(q)), enough]
            needed = (middle + spread >= sure[:, None]) | (n.sum() <= k)
            row, cell = np.nonzero(needed)
            row, cell = np.repeat(row, parts[cell]), np.repeat(cell, parts[cell])
            part = np.arange(len(cell)) - np.maximum.accumulate(
                np.where(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(cell) != 0)])[:len(cell)], np.arange(len(cell)), 0))
            for at in range(0, len(row), BLOCK_ROWS):
                some = slice(at, at + BLOCK_ROWS)
                yield pa.RecordBatch.from_pydict({
                    "cell": own[cell[some]].astype(np.int32), "part": part[some].astype(np.int32),
                    "vec_id": batch["vec_id"].to_numpy()[row[some]], "vector": batch["vector"].take(pa.array(row[some]))})

    cut = F.create_map(*[F.lit(int(x)) for pair in zip(own, parts) for x in pair])
    block = lambda c, of: F.pmod(F.xxhash64(c), of).cast("int")
    data = (data.withColumn("part", block("vec_id", cut[F.col("cell")]))
            .withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(int(query_parts) - 1))))
            .select("cell", "part", "asked", "vec_id", "vector"))
    asked = (queries.select("vec_id", "vector").mapInArrow(sent, "cell int, part int, vec_id long, vector binary")
             .withColumn("asked", block("vec_id", F.lit(int(query_parts)))))
    key = ["cell", "part", "asked"]
    found = data.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        lambda d, q: _best(d, q, k, size), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
