"""Search for windows of tokens that occur more than once in a corpus.

A *window* is a fixed number of consecutive tokens (bytes or words) of one text. The search
is exact and its work follows the amount of repeated text, not the number of windows squared:

1. Every window is named after its *anchor*, the run of a few tokens inside it with the
   smallest hash. Equal windows have equal anchors, and neighbouring windows mostly share
   one, so a text has few anchors. Those that occur once in the corpus are dropped.
2. The remaining stretches of text are grouped by anchor. A group too large for one task is
   split by longer and longer shared text, down to the whole window.
3. Each group is small; its suffixes are sorted and neighbours compared token by token.

Stretches that repeat as a whole, such as those of copied texts, are told by their hash;
one of each kind stands for all when groups are compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noisegrid.llm.common import saved, saved_as_files
from noisegrid.llm.suffixes import suffix_array

PIECE = 1 << 19  # windows looked at together; their place takes 20 bits beside the hash
GROUP_ROWS = 512
SYMBOLS_AT_ONCE = 1 << 19  # suffixes are sorted fastest where they fit a core's cache
STEPS = (16, 4, 1)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PLACE = "doc long, text_hash long, start long"
STRETCH = f"key long, {PLACE}, lead int, run int, body binary"


@dataclass(frozen=True)
class Windows:
    """What a window is: ``size`` tokens, named after ``anchor`` consecutive tokens in it."""

    size: int
    anchor: int
    words: bool

    @property
    def reach(self) -> int:
        return self.size - self.anchor + 1


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of bytes, and the powers of an odd base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    out = [np.random.default_rng(0).integers(0, 1 << 63, 256, dtype=np.uint64)]
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(n + 1, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return tuple(out)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a text with one space between words, and where its words start and end."""
    raw = np.frombuffer(text, np.uint8)
    space = SPACE[raw]
    after_word = np.concatenate([[False], ~space[:-1]]) if len(raw) else space
    body = np.where(space, np.uint8(32), raw)[~space | after_word]
    ends = np.flatnonzero(body == 32)
    if len(body) and body[-1] != 32:
        ends = np.append(ends, len(body))
    return body, np.concatenate([[0], ends[:-1] + 1])[:len(ends)], ends


def _sums(body: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any byte range of ``body`` follows."""
    value, up, _ = _powers(1 << max(20, len(body).bit_length()))
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(value[body] * up[:len(body)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Well-mixed hashes of the byte ranges [starts, ends); equal bytes have equal hashes."""
    down = _powers(1 << max(20, (len(sums) - 1).bit_length()))[2]
    x = sums[ends] - sums[starts]
    x *= down[starts]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:]) if size < width else x


def stretches(text: bytes, w: Windows) -> Iterator[tuple]:
    """Runs of neighbouring windows with a common anchor, for a piece of the text at a time:
    keys, hashes of the text they cover, first windows, their distance to the anchor, numbers
    of windows, and a function that gives the text of a run."""
    if w.words:
        data, starts, ends = word_bounds(text)
    else:
        data = np.frombuffer(text, np.uint8)
    total = len(starts) if w.words else len(data)
    for at in range(0, total - w.size + 1, PIECE):
        stop = min(total, at + PIECE + w.size - 1)
        if w.words:
            own, upto = starts[at:stop], ends[at:stop]
            piece, own, upto = data[own[0]:upto[-1]], own - own[0], upto - own[0]
        else:
            piece, own = data[at:stop], np.arange(stop - at)
            upto = own + 1
        sums = _sums(piece)
        n = len(own) - w.anchor + 1
        grams = _hashes(sums, own[:n], upto[w.anchor - 1:]) if w.words else _hashes(sums, slice(n), slice(w.anchor, None))
        grams &= ~np.uint64(0xFFFFF)
        packed = grams | np.arange(len(grams), dtype=np.uint64)
        least = _sliding_min(packed, w.reach)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        run = np.diff(np.append(first, len(least)))
        lead = (least[first] & np.uint64(0xFFFFF)).astype(np.int64) - first

        def body(i: int, piece=piece, own=own, upto=upto, first=first, run=run) -> bytes:
            return piece[own[first[i]]:upto[first[i] + run[i] + w.size - 2]].tobytes()

        same = _hashes(sums, own[first], upto[first + run + w.size - 2])
        yield (least[first] >> np.uint64(20)).view(np.int64), same.view(np.int64), first + at, lead, run, body


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _column(batch: pa.RecordBatch, name: str) -> list[bytes]:
    return batch[name].cast(pa.binary()).to_pylist()


def _anchor_keys(texts: DataFrame, w: Windows) -> DataFrame:
    """The anchors of all texts."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in _column(batch, "text"):
                for key, *_ in stretches(text, w):
                    yield pa.RecordBatch.from_pydict({"key": key})

    return texts.select("text").mapInArrow(_joined(keys), "key long")


def _places(texts: DataFrame, w: Windows) -> DataFrame:
    """Where the stretches of all texts are; ``same`` stands for the text they cover."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(_column(batch, "text")):
                for key, same, first, _, run, _ in stretches(text, w):
                    yield pa.RecordBatch.from_pydict({
                        "key": key, "same": same, "doc": np.full(len(key), batch["doc"][i].as_py()),
                        "text_hash": np.full(len(key), batch["text_hash"][i].as_py()),
                        "start": first, "run": run.astype(np.int32)})

    return texts.select("doc", "text_hash", "text").mapInArrow(_joined(places), f"key long, same long, {PLACE}, run int")


def _joined(rows: Callable, size: int = 1 << 16) -> Callable:
    """Puts the small batches that ``rows`` yields together, up to about ``size`` rows."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in rows(batches):
            waiting.append(batch)
            n += len(batch)
            if n >= size:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, n = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return joined


def _bodies(texts: DataFrame, w: Windows) -> DataFrame:
    """The stretches that begin at one of ``starts``, with the text they cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(_column(batch, "text")):
                wanted = np.array(batch["starts"][i].as_py(), np.int64)
                for key, _, first, lead, run, body in stretches(text, w):
                    own = np.flatnonzero(np.isin(first, wanted))
                    n = len(own)
                    yield pa.RecordBatch.from_pydict({
                        "key": key[own], "doc": np.full(n, batch["doc"][i].as_py()),
                        "text_hash": np.full(n, batch["text_hash"][i].as_py()), "start": first[own],
                        "lead": lead[own].astype(np.int32), "run": run[own].astype(np.int32),
                        "body": pa.array([body(k) for k in own], pa.binary())})

    return texts.select("doc", "text_hash", "text", "starts").mapInArrow(_joined(cut, 1 << 13), STRETCH)


def _split(rows: DataFrame, w: Windows, step: int) -> DataFrame:
    """Parts of stretches: windows at ``step`` neighbouring distances from the anchor, under a
    key made of all the text that such windows share."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                tokens = r["body"].split(b" ") if w.words else r["body"]
                text = b" ".join if w.words else bytes
                low = r["lead"] - r["run"] + 1
                for bucket in range(low // step, r["lead"] // step + 1):
                    nearest, farthest = bucket * step, min(bucket * step + step, w.reach) - 1
                    lead, last = min(r["lead"], farthest), max(low, nearest)
                    at, run = r["lead"] - lead, lead - last + 1
                    shared = text(tokens[r["lead"] - nearest:r["lead"] - farthest + w.size])
                    key = _hashes(_sums(np.frombuffer(shared, np.uint8)), np.array([0]), np.array([len(shared)])).view(np.int64)[0] ^ nearest
                    out.append(r | {"key": int(key), "start": r["start"] + at, "lead": lead, "run": run,
                                    "body": text(tokens[at:at + run + w.size - 1])})
            yield pa.RecordBatch.from_pylist(out, batch.schema)

    return rows.mapInArrow(parts, STRETCH)


def same_windows(text: np.ndarray, wanted: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` suffixes in sorted order, and a number for each that those share whose
    first ``size`` symbols are equal."""
    order = suffix_array(text)
    order = order[wanted[order]]
    bits = int(text.max()).bit_length()
    each = min(size, 62 // bits)
    packed = np.zeros(len(text) + each, np.int64)
    for i in range(each):
        packed[:len(text) - i] |= text[i:] << (bits * i)
    a, b = order[:-1], order[1:]
    equal = np.ones(len(a), bool)
    for at in {*range(0, size - each, each), size - each}:
        equal &= packed[a + at] == packed[b + at]
    return order, np.cumsum(np.concatenate([[0], ~equal]))


def _compared(rows: pa.Table, w: Windows, keep_first: bool) -> pa.RecordBatch:
    """Repeated windows among stretches that hold every group whole."""
    bodies, run = rows["body"].to_pylist(), rows["run"].to_numpy()
    if w.words:
        known: dict[bytes, int] = {}
        parts = [[known.setdefault(x, len(known) + 2) for x in b.split(b" ")] for b in bodies]
        text = np.array([x for p in parts for x in (*p, 1)], np.int64)
    else:
        parts = bodies
        text = np.frombuffer(b"\0".join(bodies) + b"\0", np.uint8).astype(np.int64) + 1
    first = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])[:-1]])
    owner = np.repeat(np.arange(len(run)), run)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(run) - run, run)
    wanted, row_at = np.zeros(len(text), bool), np.zeros(len(text), np.int64)
    at = first[owner] + offset
    wanted[at], row_at[at] = True, np.arange(len(owner))
    order, group = same_windows(text, wanted, w.size)
    row = row_at[order]
    again = (np.bincount(group) > 1)[group]
    if keep_first:
        place = rows["start"].to_numpy()[owner[row]] + offset[row]
        by = np.lexsort((place, rows["text_hash"].to_numpy()[owner[row]], rows["doc"].to_numpy()[owner[row]], group))
        again[by[np.concatenate([[True], group[by][1:] != group[by][:-1]])]] = False
    marked = np.zeros(len(owner) + 1, bool)
    marked[row[again]] = True
    begins = np.flatnonzero(marked[:-1] & ~(np.concatenate([[False], marked[:-2]]) & (offset > 0)))
    ends = np.flatnonzero(marked[:-1] & ~(marked[1:] & np.append(offset[1:] > 0, False)))
    own = owner[begins]
    return pa.RecordBatch.from_pydict({
        "doc": rows["doc"].to_numpy()[own], "text_hash": rows["text_hash"].to_numpy()[own],
        "start": rows["start"].to_numpy()[own] + offset[begins], "run": (ends - begins + 1).astype(np.int32)})


def _searched(groups: DataFrame, w: Windows, keep_first: bool) -> DataFrame:
    """Repeated windows of all groups; a task takes some whole groups at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            key = batch["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last group may go on
            if size + batch.nbytes > SYMBOLS_AT_ONCE and (waiting or cut):
                head = [*waiting, batch.slice(0, cut)]
                if waiting and waiting[-1]["key"][-1].as_py() == key[-1]:
                    waiting.append(batch)
                    size += batch.nbytes
                    continue
                yield _compared(pa.Table.from_batches(head), w, keep_first)
                waiting, size = [], 0
                batch = batch.slice(cut)
            waiting.append(batch)
            size += batch.nbytes
        if waiting and sum(map(len, waiting)):
            yield _compared(pa.Table.from_batches(waiting), w, keep_first)

    return (groups.repartition("key").sortWithinPartitions("key")
            .mapInArrow(search, f"{PLACE}, run int"))


def _compared_kinds(places: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Stretches that repeat as a whole, and what is left to compare: of each kind of stretch
    the first, where its key has several kinds (``kinds``)."""
    place = F.struct("doc", "text_hash", "start")
    kinds = saved_as_files(places.groupBy("key", "same").agg(F.min(place).alias("first"), F.max(place).alias("last")))
    again = places.join(kinds.where("first <> last").select("key", "same", "first"), ["key", "same"])
    again = saved((again.where(place != F.col("first")) if keep_first else again)
                  .select("doc", "text_hash", "start", "run"))
    sizes = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    return again, saved(kinds.join(sizes, "key").select("key", "first.*", "kinds"))


def repeated_windows(docs: DataFrame, w: Windows, keep_first: bool) -> DataFrame:
    """Where texts hold windows that also occur elsewhere.

    ``docs`` has ``doc`` (a number without nulls), ``text_hash`` and ``text`` (no nulls); rows
    equal in all three count as one text. With ``keep_first``, the occurrence of a window that
    comes first by (doc, text_hash, start) isn't reported; else all are.

    Returns one row per text that has any: ``doc``, ``text_hash`` and ``runs``, an array of
    (start, run): that many windows from that token on.
    """
    repeated = saved_as_files(_anchor_keys(docs, w).groupBy("key").count().where("count > 1").select("key"))
    places = saved(_places(docs, w).join(repeated, "key", "left_semi"))
    again, firsts = _compared_kinds(places, keep_first)
    wanted = firsts.groupBy("doc", "text_hash").agg(F.collect_set("start").alias("starts"))
    texts = docs.join(wanted, ["doc", "text_hash"]).dropDuplicates(["doc", "text_hash"])
    rows = saved(_bodies(texts, w).join(firsts.where(F.col("kinds") > GROUP_ROWS).select("key").distinct()
                                        .withColumn("large", F.lit(True)), "key", "left"))
    found = [again, saved(_searched(rows.where("large is null").drop("large"), w, keep_first))]
    rows = rows.where("large").drop("large")
    for step in STEPS:
        if rows.isEmpty():
            break
        rows = saved(_split(rows, w, step))
        again, firsts = _compared_kinds(rows.withColumn("same", F.xxhash64("body")), keep_first)
        rows = saved(rows.join(firsts, ["key", "doc", "text_hash", "start"]))
        small = rows.where(F.col("kinds") <= GROUP_ROWS).drop("kinds")
        found += [again, saved(_searched(small.select(*_names(STRETCH)), w, keep_first))]
        rows = rows.where(F.col("kinds") > GROUP_ROWS).select(*_names(STRETCH))
    runs = found[0]
    for more in found[1:]:
        runs = runs.union(more)
    return runs.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "run")).alias("runs"))


def covered(size: int, runs: list[dict] | None) -> np.ndarray:
    """Maximal spans [start, stop) of tokens that reported windows cover, as rows of two."""
    if not runs:
        return np.empty((0, 2), np.int64)
    at = np.array([(r["start"], r["start"] + r["run"] + size - 1) for r in runs], np.int64)
    at = at[np.argsort(at[:, 0], kind="stable")]
    reach = np.maximum.accumulate(at[:, 1])
    new = np.concatenate([[True], at[1:, 0] > reach[:-1]])
    return np.stack([at[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]], 1)


def with_marks(docs: DataFrame, w: Windows, keep_first: bool) -> DataFrame:
    """``docs`` as (rest, text, runs): the repeated windows beside each text, null where
    there are none. ``rest`` holds all columns but ``text``, by position; a null text is empty.
    Rows without doc_id come after all others."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("rest"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    marks = repeated_windows(rows.select("doc", "text_hash", "text"), w, keep_first)
    return rows.join(saved(marks), ["doc", "text_hash"], "left").select("rest", "text", "runs")
