"""Spelling variants of words, grouped under the usual spelling.

Two words are near if one inserted, deleted or replaced letter turns one into the other. To
find all near words without comparing all pairs, letters are hashed to a few symbols:

* a word becomes a reduced word, and near words have reduced words at most one edit apart;
* over so few symbols, everything one edit away from a reduced word can be listed;
* the list is joined to the reduced words that exist, and the words behind them are compared
  by their true letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noisegrid.llm.common import saved

LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 8
ROWS_AT_ONCE = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse among 64-bit numbers
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def word_counts(docs: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """(word, n): words of at least ``letters`` letters that occur ``times`` times or more in all texts.

    Words are unbroken runs of Latin letters with A-Z lower-cased. Null and empty texts have none.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{letters},}}"), F.lit(0))).alias("word"))
    return (found.select(F.translate("word", UPPER, LOWER).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times))


def symbols(word: str) -> np.ndarray:
    """The reduced word: every letter hashed to one of a few symbols, 1 to ``SYMBOLS``."""
    return np.array([crc32(c.encode()) % SYMBOLS + 1 for c in word], np.uint64)


def name(short: np.ndarray) -> np.uint64:
    """A reduced word's number: the sum of symbol times ``BASE`` ** place, in 64 bits."""
    return (short * _powers(len(short))).sum(dtype=np.uint64)


def neighbourhood(short: np.ndarray) -> np.ndarray:
    """Numbers of a reduced word and of all words one inserted, deleted or replaced symbol away.

    Each follows from the sums before and after the place of the edit, so the words themselves
    are never written out, however long they are.
    """
    power = _powers(len(short) + 1)
    terms = short * power[:-1]
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    after = before[-1] - before
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)[:, None]
    deleted = before[:-1] + after[1:] * INVERSE
    replaced = before[-1] - terms + every * power[:-1]
    inserted = before + every * power + after * BASE
    return np.unique(np.concatenate([before[-1:], deleted, replaced.ravel(), inserted.ravel()]))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, BASE)]), dtype=np.uint64)[:count]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): every pair of near words of ``words``, in both directions."""

    def with_reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array([name(symbols(w)) for w in batch["word"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(names.view(np.int64))], ["word", "reduced"])

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, found, held = [], [], 0
        for batch in batches:
            for reduced, word in zip(batch["reduced"].to_pylist(), batch["word"].to_pylist()):
                all_near = neighbourhood(symbols(word)).view(np.int64)
                found.append(all_near[all_near >= reduced])  # the others find this word themselves
                own.append(np.full(len(found[-1]), reduced))
                held += len(found[-1])
                if held > ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own)), pa.array(np.concatenate(found))], ["reduced", "other"])
                    own, found, held = [], [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own)), pa.array(np.concatenate(found))], ["reduced", "other"])

    coded = saved(words.select("word").mapInArrow(with_reduced, "word string, reduced long"))
    classes = coded.groupBy("reduced").agg(F.min("word").alias("word"))
    existing = classes.select(F.col("reduced").alias("other"))
    close = classes.mapInArrow(around, "reduced long, other long").join(existing, "other")
    others = coded.select(F.col("word").alias("near"), F.col("reduced").alias("other"))
    once = (F.col("reduced") < F.col("other")) | (F.col("word") < F.col("near"))
    pairs = saved(coded.join(close, "reduced").join(others, "other")
                  .where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "near"))
    return pairs.union(pairs.select("near", "word"))


def variants(words: DataFrame, times_more: int = 2) -> DataFrame:
    """The usual spelling of each word of ``words`` (word, n; one row per word).

    Returns per word ``form``, its most frequent near word (ties: first in code-point order) if
    that is at least ``times_more`` times as frequent, else null; ``root``, where the forms lead
    to from one word to the next (itself without a form); ``n``; ``n_near``, how many near words
    it has; and ``form_n``, how often the form occurs. Rows with a null word are left out.
    """
    words = saved(words.where("word is not null").select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = (near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    form_n = -F.col("best.rank")
    usual = form_n >= times_more * F.col("n")
    known = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, form_n).alias("form_n")))
    return known.join(_roots(known.select("word", "form")), "word").select("word", "form", "root", "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms lead to. Each pass doubles how far every word has followed them."""
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
