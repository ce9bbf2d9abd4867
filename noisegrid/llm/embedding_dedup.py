"""Near copies of embedding vectors by cosine, at any number of vectors.

Random hyperplanes give each vector a short code of signs in several tables. Vectors that
share a code in some table are candidates; their cosine is worked out in double precision
and decides. The code length follows the number of vectors, and the number of tables follows
from it, so that a pair exactly at the threshold is missed with probability ``miss`` at most.

Equal vectors are compared once, large buckets are searched in blocks, and a bucket returns
counts and a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noisegrid.llm.common import connected_components, in_blocks, saved

BUCKET_ROWS = 512
BLOCK_ROWS = 4096
ROWS_AT_ONCE = 256


def code_plan(vectors: int, cosine: float, miss: float) -> tuple[int, int]:
    """Signs in a code and number of tables for so many vectors."""
    bits = min(30, max(4, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS))))
    same = (1 - math.acos(min(1.0, cosine)) / math.pi) ** bits
    return bits, 1 if same >= 1 else math.ceil(math.log(miss) / math.log(1 - same))


def codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One code per vector and table; the planes depend on the dimension alone."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (signs << np.arange(bits)).sum(2).astype(np.int32)


def _smallest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node that the links (i, j) lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _matched(rows: pa.Table, cosine: float) -> pa.Table:
    """Links found in one bucket or pair of blocks: their weight per vector, and a forest of them."""
    table, low, high = (rows[c][0].as_py() for c in ("table", "low", "high"))
    ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "part"))
    unit = np.frombuffer(b"".join(rows["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
    own = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.int32).reshape(len(ids), -1)
    count, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(ids), ROWS_AT_ONCE):
        i, j = np.nonzero(unit[at:at + ROWS_AT_ONCE] @ unit.T >= cosine)
        i += at
        real = (i < j) & ((part[i] != part[j]) | (low == high))
        i, j = i[real], j[real]
        new = (own[i, :table] != own[j, :table]).all(1)  # a pair counts in the first table that finds it
        np.add.at(count, i[new], copies[j[new]])
        np.add.at(count, j[new], copies[i[new]])
        if len(i):
            label = _smallest(len(ids), np.concatenate([i, np.arange(len(ids))]), np.concatenate([j, label]))
    some = (count > 0) | (label != np.arange(len(ids)))
    return pa.table({"a": ids[some], "b": ids[label[some]], "links": count[some]})


def near_copies(vectors: DataFrame, cosine: float = 0.95, miss: float = 1e-6) -> DataFrame:
    """Groups of vectors linked by a cosine of ``cosine`` or more.

    Reads ``vec_id`` and ``embedding`` (an array of numbers); other columns are ignored.
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id that links lead to, itself included) and ``kept``
    (whether that is the vector itself). Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing; vectors of different length are not compared.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.forall("value", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("value", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), values.alias("value")).withColumn("usable", usable)
    good = rows.where("usable and vec_id is not null").select("vec_id", "value")
    classes = saved(good.groupBy("value").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    bits, tables = code_plan(classes.count(), cosine, miss)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch["value"]
            sizes = np.diff(value.offsets.to_numpy())
            flat = value.flatten().to_numpy()
            starts = np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x = flat[starts[own][:, None] + np.arange(size)]
                x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
                x = x / np.sqrt((x * x).sum(1, keepdims=True))
                code = codes(x, bits, tables)
                ids, copies = batch["id"].to_numpy()[own], batch["copies"].to_numpy()[own]
                units, all_codes = [v.tobytes() for v in x], [c.tobytes() for c in code]
                for t in range(tables):
                    bucket = (np.int64(size) << 40) + (np.int64(t) << 32) + code[:, t]
                    yield pa.RecordBatch.from_pydict({
                        "bucket": bucket, "table": np.full(len(own), t, np.int32), "id": ids, "copies": copies,
                        "unit": pa.array(units, pa.binary()), "codes": pa.array(all_codes, pa.binary())})

    placed = classes.repartition("id").mapInArrow(
        coded, "bucket long, table int, id long, copies long, unit binary, codes binary")
    found = saved(in_blocks(placed, "bucket", "id", BLOCK_ROWS)
                  .groupBy("bucket", "low", "high")
                  .applyInArrow(lambda t: _matched(t, cosine), "a long, b long, links long"))
    roots = connected_components(found).withColumnRenamed("node", "id")
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = saved(classes.join(roots, "id", "left").join(linked, "id", "left")
                   .select("value", "id", F.coalesce("root", "id").alias("root"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    known = good.join(groups.join(smallest, "root").select("value", "n_links", "component_id"), "value")
    alone = rows.where("not usable or vec_id is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (known.select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
