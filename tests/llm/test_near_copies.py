"""Near copies of documents and vectors against comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from noisegrid.llm import embedding_dedup, nearest, simhash


def components(near):
    label = np.arange(len(near))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label
        label = new


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(1)
    word = lambda: "".join(r.choice("abcdef") for _ in range(4))
    base = [[word() for _ in range(80)] for _ in range(12)]
    rows = [(i, " ".join(b)) for i, b in enumerate(base)]
    rows += [(100 + i, " ".join(b[:79] + ["changed"])) for i, b in enumerate(base)]
    rows += [(200, rows[3][1].upper()), (200, rows[3][1].upper()), (201, None), (202, ""), (203, " \n"), (204, "one two"), (None, rows[5][1])]
    return spark.createDataFrame([(*x, "other") for x in rows], "doc_id long, text string, fingerprint string")


def test_fingerprint_by_its_definition():
    text = "The Quick  brown fox the quick brown"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) == want and simhash.fingerprint(None, 3) == 0


def test_document_groups_equal_all_pairs(docs):
    got = simhash.near_copies(docs, words=3, distance=2).collect()
    prints = np.array([r.fingerprint for r in got], np.int64).view(np.uint64)
    root = components(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    ids = [r.doc_id for r in got]
    for i, r in enumerate(got):
        assert r.component_id == min(x for x, g in zip(ids, root) if g == root[i] and x is not None)
    assert len(got) == docs.count()


def test_one_document_of_each_group_stays(docs):
    groups = {r.component_id for r in simhash.near_copies(docs).collect()}
    kept = simhash.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(groups)


def test_close_fingerprints_share_a_shard():
    r = np.random.default_rng(2)
    a = r.integers(0, 1 << 63, 500, dtype=np.uint64)
    b = a ^ (np.uint64(1) << r.integers(0, 64, 500, dtype=np.uint64)) ^ (np.uint64(1) << r.integers(0, 64, 500, dtype=np.uint64))
    for x, y in zip(a, b):
        assert set(simhash.shards(np.array([x]), 9, 2)[0]) & set(simhash.shards(np.array([y]), 9, 2)[0])


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(3)
    x = r.standard_normal((60, 16))
    x = np.concatenate([x, x[:20] + 0.05 * r.standard_normal((20, 16)), x[:5], x[:5] * 3]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf"), 1.0]]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(x + odd)], "vec_id long, embedding array<double>, n_links string")


def test_vector_groups_equal_all_pairs(vectors):
    got = {r.vec_id: r for r in embedding_dedup.near_copies(vectors).collect()}
    x = np.array([r.embedding for r in vectors.orderBy("vec_id").limit(90).collect()])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    root = components(near)
    for i in range(90):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(90, 96))


def test_top_k_equals_full_search(vectors):
    got = [tuple(r) for r in nearest.top_k(vectors, every=10, k=5).orderBy("query_id", "rank").collect()]
    rows = [r for r in vectors.orderBy("vec_id").collect() if r.vec_id < 93 and r.embedding]
    x, ids = np.floor(256 * np.array([r.embedding for r in rows])).astype(int), np.array([r.vec_id for r in rows])
    want = []
    for i in np.flatnonzero(ids % 10 == 0):
        score = x @ x[i]
        best = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        want += [(ids[i], n, ids[j], score[j]) for n, j in enumerate(best, 1)]
    assert got == want


def test_empty_tables(spark, docs, vectors):
    assert simhash.near_copies(docs.limit(0)).count() == 0
    assert embedding_dedup.near_copies(vectors.limit(0)).count() == 0
    assert nearest.top_k(vectors.limit(0)).count() == 0
