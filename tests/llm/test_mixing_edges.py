"""Mixing of tables without any domain, or with columns named like those used inside."""

from noisegrid.llm import jobs, mixing


def test_documents_without_any_domain_keep_their_rate(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, None, None), (3, "", None)], "doc_id long, text string, source string")
    got = mixing.rates(docs, docs, "source", {})
    assert sorted((r.doc_id, r.n_tokens, r.shares, r.rate, r.copies) for r in got.collect()) == [
        (1, 2, [], 1.0, 1), (2, 0, [], 1.0, 1), (3, 0, [], 1.0, 1)]


def test_own_columns_survive(spark):
    docs = spark.createDataFrame([(i, "a b c d", "xy"[i > 0], 7, 8, 9) for i in range(5)],
                                 "doc_id long, text string, source string, copies int, row int, __copies int")
    got = mixing.mixed(docs, docs, "source", {"x": 1, "y": 1})
    assert got.columns == docs.columns
    found = [tuple(r) for r in got.collect()]
    assert set(found) == {tuple(r) for r in docs.collect()}
    assert sum(r[2] == "x" for r in found) == 4 == sum(r[2] == "y" for r in found)


def test_texts_decide_on_the_part_that_records_leave_open(spark, tmp_path):
    # texts made up for the test: "x" and "y" have words of their own, and document 0 is filed under the wrong one
    rows = [(i, "red green" if i % 2 else "one two", "xy"[i % 2]) for i in range(1, 60)] + [(0, "red green", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.mixing_rates_job(spark, str(tmp_path)).collect()}
    assert len(got) == 60 and got[1].gap <= mixing.NEAR
    assert 0.9 < got[0].shares[0] < 0.95 < got[2].shares[0] < 1
    assert all(abs(sum(r.shares) - 1) < 1e-9 for r in got.values())
