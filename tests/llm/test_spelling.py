"""Spelling variants against comparison of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from noisegrid.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(6)
    words = ["".join(r.choice("aeéÿstn") for _ in range(r.randint(4, 7))) for _ in range(120)]
    words += ["straight", "straigth", "straght", "Straight", "colour", "color", "colours", "x" * 5000, "x" * 4999]
    out = [" ".join(r.choice(words) if r.random() < .6 else words[int(r.random() ** 4 * len(words))] for _ in range(60)) for _ in range(60)]
    return out + [None, "", "12 ÉTUDE étude, Étude;étude-étude", " ".join(["x" * 5000] * 3 + ["x" * 4999] * 7),
                  " ".join(["stairaa"] * 3 + ["stairab"] * 7 + ["stairbb"] * 20)]


def test_variants_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    got = {r.word: r for r in spelling.variants(spelling.word_counts(docs)).collect()}
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {w: r.n for w, r in got.items()} == counts
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    for w, r in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n_near, r.form_n) == (form[w], root, len(close[w]), counts.get(form[w]))
    assert any(form[form[w]] for w in form if form[w])  # some forms lead on to others


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.variants(spelling.word_counts(docs)).count() == 0
    assert spelling.variants(spark.createDataFrame([(None, 5), ("alone", 3)], "word string, n long")).collect()[0].root == "alone"


def test_neighbourhood_holds_every_edit():
    short = spelling.symbols("straße")
    edits = [np.delete(short, i) for i in range(6)] + [short]
    for s in range(1, spelling.SYMBOLS + 1):
        edits += [np.insert(short, i, s) for i in range(7)] + [np.where(np.arange(6) == i, np.uint64(s), short) for i in range(6)]
    assert set(spelling.neighbourhood(short).tolist()) == {int(spelling.name(e)) for e in edits}
