"""Linear classifiers of whole texts by the words they hold, fitted on labelled documents.

Features are whether a text holds a word or a word that begins with the same four or five
letters, so that inflected and compound forms share evidence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+|[^\w\s]+")
PLAIN_WORD = re.compile(r"\w+|[^\w\s]+")  # the same, but faster, in texts without "_"
REMEMBERED_WORDS = 1 << 18
BEGINNINGS = [(n, crc32(b"%d:" % n)) for n in (4, 5)]


def word_features(word: str) -> tuple[int, ...]:
    return (crc32(word.encode("utf-8", "replace")),
            *(crc32(word[:n].encode("utf-8", "replace"), start) for n, start in BEGINNINGS if len(word) >= n))


def text_features(words: set[str]) -> np.ndarray:
    return np.unique(np.array([f for w in words for f in word_features(w)], np.uint32))


class KnownWords(dict):
    """Words and the places of their features, worked out when a word is first met."""

    def __init__(self, places: dict[int, int]):
        super().__init__()
        self.places = places

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self[word] = tuple(self.places[f] for f in word_features(word) if f in self.places)
        return found


def feature_finder(features: Sequence[int]) -> Callable[[str | None], tuple[list[int], int]]:
    """A function from a text to the places in ``features`` of those it has, in order, and its number of words."""
    known = KnownWords({f: i for i, f in enumerate(features)})

    def find(text: str | None) -> tuple[list[int], int]:
        text = (text or "").lower()
        words = (WORD if "_" in text else PLAIN_WORD).findall(text)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return sorted(set().union(*map(known.__getitem__, set(words)))) if known.places else [], len(words)

    return find


@dataclass(frozen=True)
class WordModel:
    """Log-odds of label 1: ``bias`` plus the weight of every feature that a text has."""

    bias: float
    weights: dict[int, float]

    def scorer(self) -> Callable[[str | None], tuple[float, int]]:
        """A function from a text to its probability of label 1 and its number of words."""
        features = sorted(self.weights)
        find, weights = feature_finder(features), [self.weights[f] for f in features]

        def score(text: str | None) -> tuple[float, int]:
            own, size = find(text)
            return 1 / (1 + np.exp(-np.clip(self.bias + sum(weights[i] for i in own), -30, 30))), size

        return score

    def below(self, docs: DataFrame, threshold: float) -> DataFrame:
        """The rows of ``docs`` whose own text has a score below ``threshold``."""
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            score = self.scorer()
            for batch in batches:
                yield batch.filter(pa.array([bool(score(text.as_py())[0] < threshold) for text in batch["text"]], pa.bool_()))

        return docs.mapInArrow(kept, docs.schema)

    def scores(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``score`` (probability of label 1) and ``n_words`` of every row."""
        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            score = self.scorer()
            for batch in batches:
                out, sizes = [], []
                for text in batch["text"]:
                    found, size = score(text.as_py())
                    out.append(found)
                    sizes.append(size)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(out, pa.float64()), pa.array(sizes, pa.int64())], ["doc_id", "score", "n_words"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            scored, "doc_id long, score double, n_words long")


@dataclass(frozen=True)
class DomainModel:
    """Probabilities of several domains: one model for each but the commonest, which gets the rest."""

    models: tuple[WordModel, ...]
    rest: int

    def shares(self, docs: DataFrame, keep: str) -> DataFrame:
        """``doc_id``, column ``keep``, ``n_words`` and ``shares`` (probability of each domain) of every row."""
        bias, rest, weights = np.array([m.bias for m in self.models]), self.rest, {}
        for i, model in enumerate(self.models):
            for feature, weight in model.weights.items():
                weights.setdefault(feature, np.zeros(len(bias)))[i] = weight
        features = sorted(weights)
        table = np.array([weights[f] for f in features]).reshape(len(features), len(bias))

        def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = feature_finder(features)
            for batch in batches:
                odds, sizes = np.tile(bias, (batch.num_rows, 1)), []
                for i, text in enumerate(batch["text"]):
                    own, size = find(text.as_py())
                    if own:
                        odds[i] += table.take(own, axis=0).sum(axis=0)
                    sizes.append(size)
                found = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                found = np.insert(found, rest, np.maximum(0.0, 1 - found.sum(axis=1)), axis=1)
                found /= found.sum(axis=1, keepdims=True)
                ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch[keep], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, found.ravel())],
                    ["doc_id", keep, "n_words", "shares"])

        rows = docs.select(F.col("doc_id").cast("long"), keep, "text")
        return rows.mapInArrow(shared, f"doc_id long, `{keep}` {rows.schema[keep].dataType.simpleString()}, n_words long, shares array<double>")


def _sparse(rows: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every feature among ``chosen`` that a row has."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    flat = np.concatenate([np.empty(0, np.uint32), *rows])
    at = np.minimum(np.searchsorted(chosen, flat), max(0, len(chosen) - 1))
    real = chosen[at] == flat if len(chosen) else np.zeros(len(flat), bool)
    return row[real], at[real]


def fit(docs: DataFrame, labels: DataFrame, label: str, most_rows: int = 6000, features: int = 4096,
        even: bool = False, changed: Callable[[set[str]], set[str]] | None = None, penalty: float = 1.0,
        ridge: float = 1e-4, steps: int = 1000) -> WordModel:
    """Fit a model of ``label`` (0 or 1) on at most ``most_rows`` labelled documents.

    Up to half of them are taken from either label, by a hash of doc_id, and weighted as the
    labels are spread in the whole table; with ``even``, both labels weigh the same. ``changed`` may give
    a variant of a text's words that means the same for the label; differences between the
    log-odds of both are penalised by ``penalty``. Null labels and documents without text
    are left out; without examples of both labels every score is the labels' mean.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    order = F.xxhash64("doc_id")
    spread = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    halves = [known.where(F.col("label") == y).orderBy(order, "doc_id").limit(most_rows // 2) for y in (0, 1)]
    rows = _examples(docs, halves[0].union(halves[1]), changed)
    y = np.array([r.label for r in rows], float)
    part = 0.5 if even else spread.get(1, 0) / max(1, sum(spread.values()))
    worth = np.where(y == 1, part / max(1, y.sum()), (1 - part) / max(1, (1 - y).sum()))
    return _learned(rows, y, worth, features, penalty, ridge, steps)


def fit_domains(docs: DataFrame, labels: DataFrame, label: str, domains: Sequence, most_rows: int = 6000) -> DomainModel:
    """Fit a model of which of ``domains`` a text belongs to, on at most ``most_rows`` labelled documents.

    Every domain gives the same number of them, if it has as many, weighted as the domains are
    spread in the whole table. Other values of ``label`` and documents without text are left out.
    """
    place = F.array_position(F.array(*map(F.lit, domains)), F.col(label)).cast("int") - 1
    known = (labels.where(F.col(label).isin(*domains) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(place).alias("label")))
    spread = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order, each = F.xxhash64("doc_id"), max(1, most_rows // len(domains))
    chosen = [known.where(F.col("label") == d).orderBy(order, "doc_id").limit(each) for d in range(len(domains))]
    rows = _examples(docs, reduce(DataFrame.union, chosen))
    own = np.array([r.label for r in rows], int)
    held = np.bincount(own, minlength=len(domains))
    worth = np.array([spread[d] / held[d] for d in own]) / max(1, sum(spread.values()))
    rest = max(range(len(domains)), key=lambda d: spread.get(d, 0))
    return DomainModel(tuple(_learned(rows, (own == d).astype(float), worth) for d in range(len(domains)) if d != rest), rest)


def _examples(docs: DataFrame, chosen: DataFrame, changed: Callable[[set[str]], set[str]] | None = None) -> list:
    """``label`` and features of the documents in ``chosen``, and of their variants that differ."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = [], []
            for text in batch["text"]:
                words = set(WORD.findall(text.as_py().lower()))
                variant = changed(words) if changed else words
                own.append(text_features(words).tobytes())
                other.append(b"" if variant == words else text_features(variant).tobytes())
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(own, pa.binary()), pa.array(other, pa.binary())],
                                             ["label", "own", "other"])

    return (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select(F.col("label").cast("int"), "text").mapInArrow(described, "label int, own binary, other binary").collect())


def _learned(rows: list, y: np.ndarray, worth: np.ndarray, features: int = 4096, penalty: float = 1.0,
             ridge: float = 1e-4, steps: int = 1000) -> WordModel:
    """The model of ``y`` (0 or 1 for each of ``rows``), whose errors count by ``worth``."""
    if not len(y) or y.min() == y.max():
        mean = float(np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6))
        return WordModel(float(np.log(mean / (1 - mean))), {})
    own = [np.frombuffer(r.own, np.uint32) for r in rows]
    # evidence for label 1: features that are clearly more frequent there than elsewhere
    all_features, column = np.unique(np.concatenate(own), return_inverse=True)
    row = np.repeat(np.arange(len(own)), [len(o) for o in own])
    with_one = np.bincount(column, y[row], len(all_features)) / y.sum()
    without = np.bincount(column, 1 - y[row], len(all_features)) / (1 - y).sum()
    both = (with_one + without) / 2
    strength = (with_one - without) / np.sqrt(both * (1 - both) + 1 / len(y))
    best = np.sort(np.argsort(-strength, kind="stable")[:features])
    chosen_features = all_features[best[strength[best] > 0]]
    r, c = _sparse(own, chosen_features)
    pairs = [(o, np.frombuffer(x.other, np.uint32)) for o, x in zip(own, rows) if x.other]
    minus, plus = (_sparse([p[i] for p in pairs], chosen_features) for i in (0, 1))
    n, k = len(y), len(chosen_features)
    weights, bias, speed, pushed = np.zeros(k), 0.0, np.zeros(k), 0.0
    # steps no longer than the steepest bend of the loss allows (its trace is an upper bound)
    bend = 0.25 * (1 + (worth * np.bincount(r, minlength=n)).sum()) + penalty / n * (len(plus[0]) + len(minus[0])) + ridge
    rate = 1 / bend
    for _ in range(steps):
        ahead, up = weights + 0.9 * speed, bias + 0.9 * pushed
        error = 1 / (1 + np.exp(-np.clip(up + np.bincount(r, ahead[c], n), -30, 30))) - y
        error *= worth
        slope = np.bincount(c, error[r], k) + ridge * ahead
        if pairs:
            gap = np.bincount(plus[0], ahead[plus[1]], len(pairs)) - np.bincount(minus[0], ahead[minus[1]], len(pairs))
            slope += penalty / n * (np.bincount(plus[1], gap[plus[0]], k) - np.bincount(minus[1], gap[minus[0]], k))
        speed, pushed = 0.9 * speed - rate * slope, 0.9 * pushed - rate * error.sum()
        weights, bias = weights + speed, bias + pushed
    return WordModel(float(bias), dict(zip(chosen_features.tolist(), weights.tolist())))
