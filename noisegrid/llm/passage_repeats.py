"""Removal of passages of words that occur anywhere else in the corpus.

Suffixes that may begin a repeated passage are split by what they have in common into groups
that fit in memory; groups that are too large go on to longer common text. The suffixes of a
group, sorted, are the leaves of its suffix tree from left to right, and neighbours that
agree on at least the window's words lie below the same deep inner node, a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noisegrid.llm.repeats import WORD, Windows, _column, covered, with_marks, word_bounds


def _cut(docs: DataFrame, size: int) -> DataFrame:
    w = Windows(size=size, anchor=max(1, size // 6), words=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, words, gone = [], [], []
            for text, runs in zip(_column(batch, "text"), batch["runs"].to_pylist()):
                total = len(word_bounds(text)[1])
                spans = covered(size, runs).tolist()
                if spans:
                    at = [m.start() for m in WORD.finditer(text)] + [len(text)]
                    edges = [0, *(at[x] for span in spans for x in span), len(text)]
                    text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append(text)
                words.append(total)
                gone.append(sum(b - a for a, b in spans))
            yield pa.RecordBatch.from_arrays(
                [batch["rest"], pa.array(out, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(gone, pa.int64())],
                ["rest", "text", "n_words", "n_removed"])

    rows = with_marks(docs, w, keep_first=False)
    return rows.mapInArrow(cut, f"rest {rows.schema['rest'].dataType.simpleString()}, text string, n_words long, n_removed long")


def removed_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """What is left of each text without its repeated passages.

    Words are parted by ASCII white space. Every word covered by ``size`` consecutive words
    that also start anywhere else, in the same text or another, goes, at all places; passages
    are judged on the texts as given. Reads ``doc_id`` and ``text`` (null: no words) and
    returns per row: ``doc_id``, ``text`` (the rest, its white space as it was), ``n_words``
    (before) and ``n_removed``. Rows equal in doc_id and text are one text and fare alike.
    """
    return _cut(docs.select("doc_id", "text"), size).select(
        F.col("rest.c0").cast("long").alias("doc_id"), "text", "n_words", "n_removed")


def without_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """``docs`` with all its columns and rows, each text without its repeated passages.

    A text from which nothing goes stays exactly as it is, null included.
    """
    others = [c for c in docs.columns if c != "text"]
    by_name = {c: F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)}
    flag = F.col("text").isNull()
    marked = _cut(docs.withColumn("__no_text", flag), size)
    text = F.when(~F.col(f"rest.c{len(others)}"), F.col("text")).alias("text")
    return marked.select(*[text if c == "text" else by_name[c] for c in docs.columns])
