"""How often to take each document so that domains meet their share of the tokens.

Documents needn't belong to one domain: a classifier fitted on a labelled table gives the
probability of each domain, and a document adds its tokens to every domain by that share.
Where a document's domain is recorded, that counts as far as records are trusted, and the
classifier decides on the rest.
Rates per document follow from least squares with a lower bound, by projected gradient steps
over the distributed table; only one sum per domain and partition reaches the driver in each step.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noisegrid.llm.common import saved
from noisegrid.llm.word_model import DomainModel, WordModel, fit_domains

#: Largest difference between a domain's share of the tokens and its weight that counts as met.
NEAR = 1e-4


def rates_after(pushes: np.ndarray, pulls: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rates after all steps so far, and the point ahead of them where the next gap is taken.

    Every rate starts at 1 (or ``least``, if that is more) and is brought back to ``least``
    whenever a step takes it below. ``pulls`` has a row per document; ``pushes`` has a row per
    step: how far ahead of the rates its successor looks, then the step along ``pulls``.
    """
    rate = ahead = np.full(len(pulls), max(1.0, least))
    for step in pushes:
        after = np.maximum(least, ahead + pulls @ step[1:])
        rate, ahead = after, np.maximum(least, after + step[0] * (after - rate))
    return rate, ahead


def solved(rows: DataFrame, weights: np.ndarray, least: float, total: float | None, steps: int) -> tuple[Callable, float]:
    """Find rates of ``rows`` (``n_tokens``, ``shares``) by projected gradient steps.

    Returns a function from shares (a row per document) to rates, and the largest difference
    that is left between a domain's part of the tokens and its weight (or, with ``total``,
    between its tokens and those asked for, as a part of ``total``).
    """
    def pulls(shares: np.ndarray) -> np.ndarray:
        # without a total, a domain's surplus over its weight is what has to vanish
        return shares if total is not None else shares - shares.sum(1, keepdims=True) * weights

    def summed(value: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of ``value(tokens, shares)`` over all batches."""
        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = 0.0
            for batch in batches:
                if batch.num_rows:
                    found = found + value(batch["n_tokens"].to_numpy().astype(float), matrix(batch["shares"], len(weights)))
            if isinstance(found, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["part"])

        got = rows.select("n_tokens", "shares").mapInArrow(parts, "part binary").collect()
        return np.sum([np.frombuffer(r.part) for r in got], axis=0) if got else np.zeros(1)

    n = len(weights)
    goal = weights * total if total is not None else np.zeros(n)
    bend = summed(lambda t, s: (pulls(s).T @ (pulls(s) * t[:, None])).ravel())
    scale = np.linalg.pinv(bend.reshape(n, n), rcond=1e-9, hermitian=True) if bend.any() else np.zeros((n, n))
    pushes, pace, last = np.zeros((0, n + 1)), 1.0, np.inf
    while True:
        def now(t: np.ndarray, s: np.ndarray, pushes: np.ndarray = pushes) -> np.ndarray:
            rate, ahead = rates_after(pushes, pulls(s), least)
            return np.concatenate([(t * rate) @ pulls(s), (t * ahead) @ pulls(s), [(t * rate) @ s.sum(1)]])

        got = summed(now)
        if len(got) == 1:
            break
        gap, ahead, tokens = goal - got[:n], goal - got[n:-1], total if total is not None else got[-1]
        left, size = float(np.abs(gap).max() / max(1.0, tokens)), float(gap @ scale @ gap)
        if left <= NEAR or len(pushes) == steps:
            return lambda s: rates_after(pushes, pulls(s), least)[0], left
        if size > last:  # went too far ahead: gather speed anew
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        pushes = np.vstack([pushes, [(pace - 1) / faster, *(scale @ ahead)]])
        pace, last = faster, size
    return lambda s: rates_after(pushes, pulls(s), least)[0], 0.0


def matrix(shares: pa.Array, domains: int) -> np.ndarray:
    return shares.flatten().to_numpy(zero_copy_only=False).reshape(-1, domains)


def rates(docs: DataFrame, labels: DataFrame, label: str, weights: Mapping, least: float = 0.0,
          total: float | None = None, steps: int = 200, trust: float = 1.0) -> DataFrame:
    """Rates at which documents meet the target shares of any number of domains.

    ``weights`` has the domains, which are values of ``label``, and how their tokens shall
    relate; ``total`` is the number of tokens asked for, by default whatever number the shares
    can be met with. ``least`` is the lowest rate a document may get. Reads ``doc_id``, ``text``
    and, if ``docs`` has it, ``label``: documents with a value there belong to that domain alone,
    and to none if it has no weight; then they keep their rate and don't count. The domains of
    all others are estimated from their text, as learned from ``labels`` (``doc_id``, ``label``).
    With ``trust`` below 1, only that part of a document goes to the recorded domain, and the
    rest is dealt out by its text, since texts of one domain often read like those of another.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``shares`` (probability of each domain,
    in the order of ``weights``), ``rate``, ``copies``, a whole number that is the rate on average,
    and ``gap``, by how much the shares of all documents together miss their targets at most (the same in every row).
    A gap that is left because no rates can close it is also given as a warning. Without any
    domain in ``weights`` each document keeps a rate of 1, or ``least`` if that is more.
    """
    domains, parts = list(weights), np.array(list(weights.values()), float)
    recorded = F.col(label) if label in docs.columns else F.lit(None).cast(labels.schema[label].dataType)
    marked = docs.select("doc_id", "text", recorded.alias("domain"))
    if not domains:
        rate = max(1.0, least)
        return DomainModel((), 0).shares(marked, "domain").select(
            "doc_id", F.col("n_words").alias("n_tokens"), F.array().cast("array<double>").alias("shares"),
            F.lit(rate).alias("rate"), F.lit(round(rate)).alias("copies"), F.lit(0.0).alias("gap"))
    if label in docs.columns and trust == 1 and marked.where("domain is null").isEmpty():
        model = DomainModel((WordModel(0.0, {}),) * (len(domains) - 1), 0)  # nothing to estimate
    else:
        model = fit_domains(docs, labels, label, domains)
    alone = F.transform(F.array(*map(F.lit, domains)), lambda d: (d == F.col("domain")).cast("double"))
    blended = F.zip_with(alone, "shares", lambda own, read: trust * own + (1 - trust) * read)
    shares = F.when(F.col("domain").isNull(), F.col("shares")).when(F.col("domain").isin(domains), blended).otherwise(alone)
    rows = saved(model.shares(marked, "domain").select("doc_id", F.col("n_words").alias("n_tokens"), shares.alias("shares")))
    rate_of, gap = solved(rows, parts / parts.sum(), least, total, steps)
    if gap > NEAR:
        warnings.warn(f"domains miss their share of the tokens by up to {gap:.4f}", stacklevel=2)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(rate_of(matrix(batch["shares"], len(domains))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "rate"])

    chance = (F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    return (rows.mapInArrow(rated, "doc_id long, n_tokens long, shares array<double>, rate double")
            .select("doc_id", "n_tokens", "shares", "rate",
                    F.floor(F.col("rate") + chance).cast("int").alias("copies"), F.lit(gap).alias("gap")))


def mixed(docs: DataFrame, labels: DataFrame, label: str, weights: Mapping, least: float = 1.0) -> DataFrame:
    """``docs`` with each row as often as its rate says.

    With a lowest rate of 1 no document is lost: a domain that falls short is repeated.
    """
    found = rates(docs, labels, label, weights, least)
    often = found.where("copies <> 1").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(often, "doc_id", "left")
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1))))).select("row.*")
