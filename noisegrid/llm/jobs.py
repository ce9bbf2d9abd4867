"""Corpus jobs over stored tables: each takes (spark, tables folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noisegrid.llm import bpe, byte_repeats, embedding_dedup, filter_audit, mixing, nearest, page_text, passage_repeats, sharding, simhash
from noisegrid.llm import toxicity as toxic
from noisegrid.shipping import ship_package
from noisegrid.storage import run_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, with the package made available to the executors' Python."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def embedding_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embedding vectors are near copies of each other (cosine of 0.95 or more)."""
    return embedding_dedup.near_copies(table(spark, tables_dir, "embeddings"), cosine=0.95)


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies by fingerprint (3-word shingles, 2 bits at most)."""
    groups = simhash.near_copies(table(spark, tables_dir, "documents"), words=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def byte_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier."""
    cut = byte_repeats.without_repeats(table(spark, tables_dir, "documents"), size=100)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def passage_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur anywhere else."""
    cut = passage_repeats.removed_passages(table(spark, tables_dir, "documents"), size=35)
    kept = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))


def tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    coded = bpe.encode(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 8 shards of near equal bytes; the slot map of the run is kept beside its data."""
    placed = sharding.place(table(spark, tables_dir, "documents"), run_folder(spark, "slot-map"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best partners by inner product of every 50th embedding vector."""
    return nearest.top_k(table(spark, tables_dir, "embeddings"), every=50, k=5)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones that aren't held out."""
    return toxic.toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def mixing_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document so that every source holds the same share of all tokens.

    A tenth of each document counts for the sources that its text reads like.
    """
    docs = table(spark, tables_dir, "documents")
    sources = [r.source for r in docs.where("source is not null").select("source").distinct().orderBy("source").collect()]
    return mixing.rates(docs, docs, "source", dict.fromkeys(sources, 1.0), trust=0.9)


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each stored web page."""
    return page_text.main_text(table(spark, tables_dir, "pages"))


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove per language, for every order of applying them."""
    rows = filter_audit.text_failures(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return filter_audit.audit(rows, "ABCDE")
