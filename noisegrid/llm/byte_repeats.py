"""Removal of long byte strings that occur earlier in the corpus.

Repeated strings are found by suffix sorting: each group of text that may hold some is sorted
by difference-cover sampling (:mod:`noisegrid.llm.suffixes`), and neighbours in that order
are compared over the given length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from noisegrid.llm.repeats import Windows, _column, covered, with_marks


def without_repeats(docs: DataFrame, size: int = 100) -> DataFrame:
    """Cut every byte covered by a ``size``-byte string that also starts earlier.

    Earlier means in a row with a smaller doc_id, or before in the same text; strings are
    judged on the texts as given and never reach across rows. Reads ``doc_id`` and ``text``
    (null: empty) and returns per row: ``doc_id``, ``n_bytes``, ``removed`` (array of start
    and stop in bytes, maximal and in order) and ``kept`` (the remaining bytes, which need
    not be valid text). Rows equal in doc_id and text are one text and fare alike; rows
    without doc_id come last.
    """
    w = Windows(size=size, anchor=max(1, size // 4), words=False)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, sizes = [], [], []
            for text, runs in zip(_column(batch, "text"), batch["runs"].to_pylist()):
                own = covered(size, runs).tolist()
                edges = [0, *(x for span in own for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "stop": b} for a, b in own])
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    rows = with_marks(docs.select("doc_id", "text"), w, keep_first=True)
    return rows.selectExpr("cast(rest.c0 as long) doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")
