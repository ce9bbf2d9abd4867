"""Classifier of toxic texts that doesn't hold neutral mentions of groups against a text.

Labelled texts are repeated with their identity terms swapped for others of the same kind,
and the fit penalises any difference that makes to the score. What is left as evidence is
how people are spoken of, not who they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noisegrid.llm.word_model import WordModel, fit

#: Identity terms by kind; a term is swapped for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus"),
    ("black", "white", "asian", "latino"), ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)


def swapped(words: set[str], kinds: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> set[str]:
    """``words`` with every identity term replaced by the next one of its kind."""
    after = {a: b for kind in kinds for a, b in zip(kind, kind[1:] + kind[:1])}
    return {after.get(w, w) for w in words}


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for judging the classifier and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame, most_rows: int = 6000) -> WordModel:
    """Fit on at most ``most_rows`` labelled documents that aren't held out."""
    return fit(docs, labels.where(~held_out()), "toxic", most_rows=most_rows, even=True, changed=swapped, penalty=5.0)


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every whole text of ``docs``, learned from ``labels`` (doc_id, toxic).

    Returns per row ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` on). Null and empty texts are scored like texts without any evidence.
    """
    scored = toxicity_model(docs, labels).scores(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text is scored ``threshold`` or more."""
    return toxicity_model(docs, labels).below(docs, threshold)
