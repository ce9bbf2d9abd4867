"""What each of several filters removes, for every order in which they can be applied.

Whether a document passes is a matter of which filters it fails, so documents are counted by
that set first: at most 32 cells for five filters, whatever the number of documents. All
subsets of filters are then visited in Gray-code order, where each differs from the one before
by a single filter. Every cell counts how many active filters it fails; turning one filter on
or off changes that count for the cells that fail it, and the running number of survivors by
those that come to zero or leave it. The survivors of all subsets are kept, and each step of
each order is a difference of two of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noisegrid.llm.common import saved

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def survivors(fails: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Summed ``counts`` of the cells that pass, by the bit set of active filters.

    ``fails`` holds the bit set of filters that each cell fails, ``counts`` its row of counts.
    """
    left = np.zeros((1 << filters, counts.shape[1]), np.int64)
    active, running, before = np.zeros(len(fails), int), counts.sum(0), 0
    left[0] = running
    for i in range(1, 1 << filters):
        now = i ^ i >> 1
        toggled = now ^ before
        hit = fails & toggled > 0
        if now & toggled:
            running = running - counts[hit & (active == 0)].sum(0)
            active[hit] += 1
        else:
            active[hit] -= 1
            running = running + counts[hit & (active == 0)].sum(0)
        left[now], before = running, now
    return left


def steps(left: np.ndarray, names: str) -> pd.DataFrame:
    """One row per order of the filters and step, from the survivors of all subsets."""
    full, rows, total = len(left) - 1, [], dict.fromkeys(names, 0)
    for order in permutations(names):
        active = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            lost = left[active] - left[active | bit]
            active |= bit
            total[name] += lost[0]
            rows.append(("".join(order), step, left[active][0], lost[0], left[0][0] - left[bit][0] - lost[0],
                         left[full ^ bit][0] - left[full][0], lost[1], lost[2]))
    out = pd.DataFrame(rows, columns=["filter_order", "step", *COUNTS[:-1]])
    return out.assign(shapley=[total[order[step - 1]] for order, step in zip(out.filter_order, out.step)])


def audit(rows: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Steps of all orders of ``filters``, for each value of ``part``.

    ``rows`` has ``part``, ``good``, ``toxic`` and one boolean column per filter, true for rows
    that fail it; null counts as false. Filters have names of one letter. Returns per part,
    ``filter_order`` and ``step`` (from 1) the rows ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but went earlier), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed rows of that kind), and ``shapley`` (what its
    filter removes, summed over all orders). A null part is returned as an empty string.
    """
    names = "".join(filters)
    failed = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    cells = rows.groupBy(F.coalesce("part", F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def walked(part: pd.DataFrame) -> pd.DataFrame:
        left = survivors(part.failed.to_numpy(), part[["rows", "good", "toxic"]].to_numpy(), len(names))
        return steps(left, names).assign(part=part.part.iloc[0])[["part", "filter_order", "step", *COUNTS]]

    return cells.groupBy("part").applyInPandas(
        walked, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five text filters each document fails, with its labels.

    Returns ``part`` (its lang), ``good`` and ``toxic`` (by ``labels``; false without one) and:

    A  under 100 words
    B  under 80 different words in 100
    C  over 10 capital letters (A-Z) in 100 characters
    D  any of the characters # $ % & * |
    E  the same text as a document with a smaller doc_id

    Words are parted by ASCII white space. A null text is empty. A null doc_id is smaller than
    none and fits no label; if a doc_id has several labels, one that says so is enough.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    own = docs.select("doc_id", F.col("lang").alias("part"), text.alias("text"), words.alias("words"))
    checked = saved(own.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 10 * F.char_length("text").cast("long")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D")))
    firsts = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (checked.join(firsts, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
            .select("part", "good", "toxic", "A", "B", "C", "D", copy.alias("E")))
