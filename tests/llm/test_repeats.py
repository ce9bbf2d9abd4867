"""Removal of repeated strings and passages against a plain search of all windows."""

import random
from collections import defaultdict

import numpy as np
import pytest

from noisegrid.llm import byte_repeats, passage_repeats, repeats
from noisegrid.llm.suffixes import suffix_array


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(4)
    text = lambda n: " ".join("".join(r.choice("abcdeé") for _ in range(r.randint(1, 6))) for _ in range(n))
    passage = text(60)
    rows = [(i, f"{text(r.randint(0, 90))} {passage}\n\t{text(30)}") for i in range(25)]
    rows += [(50 + i, rows[i][1]) for i in range(5)] + [(60, "a" * 400), (61, "ab " * 200), (62, None), (63, ""), (None, rows[1][1]), (3, rows[3][1]), (4, text(50))]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, run int, key string")


def masks(docs, size, words, keep_first):
    texts = sorted({(2 ** 63 - 1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()})
    tokens = {k: k[1].encode().split() if words else k[1].encode() for k in texts}
    where, mask = defaultdict(list), {k: np.zeros(len(t), bool) for k, t in tokens.items()}
    for k, t in tokens.items():
        for i in range(len(t) - size + 1):
            where[tuple(t[i:i + size])].append((k, i))
    for found in where.values():
        for k, i in found[1:] if keep_first else found * (len(found) > 1):
            mask[k][i:i + size] = True
    return tokens, mask


@pytest.mark.parametrize("group_rows", [512, 2])
def test_byte_strings(docs, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    tokens, mask = masks(docs, 100, False, True)
    got = byte_repeats.without_repeats(docs, 100).collect()
    want = [(k[0], bytes(np.frombuffer(t, np.uint8)[~mask[k]])) for k, t in tokens.items()]
    assert {(2 ** 63 - 1 if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in got} == set(want)
    assert len(got) == docs.count()


@pytest.mark.parametrize("group_rows", [512, 2])
def test_passages(docs, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    tokens, mask = masks(docs, 35, True, False)
    got = passage_repeats.removed_passages(docs, 35).collect()
    want = {(k[0], b" ".join(w for w, gone in zip(t, mask[k]) if not gone).decode(), int(mask[k].sum())) for k, t in tokens.items()}
    assert {(2 ** 63 - 1 if r.doc_id is None else r.doc_id, " ".join(r.text.split()), r.n_removed) for r in got} == want


def test_documents_keep_columns_and_untouched_texts(docs):
    got = passage_repeats.without_passages(docs, 35)
    assert got.columns == docs.columns and got.count() == docs.count()
    assert {r.doc_id: r.text for r in got.collect()}[62] is None
    assert passage_repeats.without_passages(docs.limit(0)).count() == 0


def test_suffix_order():
    r = np.random.default_rng(5)
    for _ in range(300):
        s = r.integers(1, 4, r.integers(1, 40))
        assert suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: tuple(s[i:]))
