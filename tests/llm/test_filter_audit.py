"""Every step of every filter order against plain filtering, one filter after the other."""

import random
import re
from itertools import permutations
from math import factorial

import numpy as np
import pytest

from noisegrid.llm import filter_audit

DOCS = "doc_id long, text string, lang string, good string"


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(4)
    texts = [" ".join(r.choice(["ab", "Cd", "EF", "gh$", *map(str, range(150))]) for _ in range(r.choice([0, 3, 90, 100, 130]))) for _ in range(60)]
    texts += [None, "", " ", "é" * 9 + "A", "word\x0bword " * 60, "A" * 11 + "b" * 89, "A" * 10 + "b" * 90]
    docs = [(i, r.choice(texts), r.choice(["en", "de", None, ""]), "other") for i in range(300)]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1, None]), "x") for i in range(0, 400, 3)] + [(3, 0, 1, "x")]
    return docs, labels


def failed(docs, doc):
    text = doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((d[1] or "") == text and d[0] < doc[0] for d in docs)}


def test_audit_equals_plain_filtering(spark, tables):
    docs, labels = tables
    rows = filter_audit.text_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int, lang string"))
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit(rows, "ABCDE").collect()}
    assert len(got) == 3 * 120 * 5
    fails = {d[0]: failed(docs, d) for d in docs}
    good, toxic = ({x[0] for x in labels if x[i] == 1} for i in (1, 2))
    for part in ("en", "de", ""):
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, all_of = [d[0] for d in docs if (d[2] or "") == part], [d[0] for d in docs if (d[2] or "") == part]
            for step, name in enumerate(order, 1):
                out = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                r = got[part, "".join(order), step]
                assert (r.kept, r.removed) == (len(left), len(out))
                assert r.redundant == sum(fails[i][name] for i in all_of) - len(out)
                assert r.unique_fails == sum(fails[i][name] and sum(fails[i].values()) == 1 for i in all_of)
                assert (r.good_lost, r.toxic_lost) == (len(good & set(out)), len(toxic & set(out)))
                shapley[name] += len(out)
        assert all(r.shapley == shapley[r.filter_order[r.step - 1]] for (p, _, _), r in got.items() if p == part)


def test_gray_code_survivors_equal_sums():
    r = np.random.default_rng(1)
    fails, counts = np.arange(16), r.integers(0, 99, (16, 3))
    left = filter_audit.survivors(fails, counts, 4)
    assert all((left[s] == counts[fails & s == 0].sum(0)).all() for s in range(16))
    assert len(filter_audit.steps(left, "WXYZ")) == 4 * factorial(4)


def test_repeated_and_unnamed_documents(spark):
    docs = spark.createDataFrame([(1, "a", "en", ""), (1, "a", "en", ""), (2, "a", "en", ""), (None, "a", "en", "")], DOCS)
    rows = filter_audit.text_failures(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert rows.where("E").count() == 1
    assert filter_audit.audit(rows.limit(0), "ABCDE").count() == 0
