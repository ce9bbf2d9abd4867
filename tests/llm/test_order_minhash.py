"""Order-aware fingerprints: what they see, and how they count."""

import random

import pytest
from pyspark.sql import functions as F

from noisegrid.llm import order_minhash

WORDS = [f"w{i}" for i in range(900)]


@pytest.fixture(scope="module")
def prints(spark):
    r = random.Random(5)
    blocks = [WORDS[i:i + 9] for i in range(0, 900, 9)]
    r.shuffle(blocks)
    texts = {
        "whole": WORDS, "start": WORDS[:600] + [f"x{i}" for i in range(300)], "blocks moved": sum(blocks, []),
        "halves swapped": WORDS[450:] + WORDS[:450], "repeated": WORDS * 2, "other": [f"y{i}" for i in range(900)],
        "few": ["one", "two"], "long": [f"z{i % 70001}" for i in range(300_000)],
    }
    rows = [(name, " ".join(words), "other") for name, words in texts.items()]
    rows += [("spaced", "\n " + "\t\t".join(WORDS) + " ", ""), ("null", None, None), ("empty", "", ""), ("blank", " \n", ""), (None, "one two", "")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, fingerprint string")
    return {row.doc_id: row.fingerprint for row in order_minhash.fingerprints(docs).collect()}


def like(spark, a, b):
    return spark.range(1).select(order_minhash.likeness(F.lit(a), F.lit(b))).first()[0]


def test_equal_words_have_equal_fingerprints(prints):
    assert prints["whole"] == prints["spaced"] and prints["few"] == prints[None]
    assert prints["null"] == prints["empty"] == prints["blank"] == "0" * 256
    assert len(prints["long"]) == 256 and "0000" not in prints["long"]


def test_likeness_follows_edits_and_order(spark, prints):
    edited, moved = like(spark, prints["whole"], prints["start"]), like(spark, prints["whole"], prints["blocks moved"])
    assert 0.1 < edited < 0.5 and like(spark, prints["whole"], prints["other"]) == 0
    # The moved blocks keep 5 of 9 shingles, the swapped halves nearly all; order costs them about half of the pairs.
    assert moved < 0.3 and 0.25 < like(spark, prints["whole"], prints["halves swapped"]) < 0.75
    assert like(spark, prints["whole"], prints["repeated"]) < 0.6  # repetition counts
    assert like(spark, prints["null"], prints["empty"]) == 1 and like(spark, prints["null"], prints["few"]) == 0


def test_bins_keep_the_two_smallest_numbered_shingles(spark):
    """Against a plain count of occurrences, on words that repeat a lot."""
    r = random.Random(2)
    words = [r.choice("abc") for _ in range(400)]
    text, k = " ".join(words), 5
    hashed = spark.createDataFrame([(" ".join(words[i:i + k]), i) for i in range(len(words) - k + 1)], "s string, i long") \
        .select("i", F.xxhash64(*[F.xxhash64(F.split("s", " ")[n]) for n in range(k)]).alias("h")).orderBy("i").collect()
    seen, numbered = {}, []
    for i, h in hashed:
        name = h >> 30
        seen[name] = seen.get(name, 0) + 1
        numbered.append((h >> 58, name, seen[name] - 1, i))
    values = spark.createDataFrame(numbered, "bin long, name long, n int, i long").withColumn(
        "value", F.when(F.col("n") == 0, F.col("name")).otherwise(F.shiftright(F.xxhash64("name", "n"), 30)))
    bins = {}
    for row in values.collect():
        bins.setdefault(row.bin, []).append((row.value, row.i))
    pairs = [(b, [v for v, _ in sorted(sorted(rows)[:2], key=lambda x: x[1])]) for b, rows in bins.items()]
    want = ["0000"] * 64
    for b, pair in pairs:
        name = spark.range(1).select(F.xxhash64(*map(lambda v: F.lit(v).cast("long"), pair))).first()[0]
        want[b + 32] = f"{name % 0xFFFF + 1:04X}"
    got = spark.range(1).select(order_minhash.fingerprint(F.lit(text))).first()[0]
    assert got == "".join(want)


def test_no_documents(spark):
    assert order_minhash.fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
