import pytest

from tessera.llm import token_counts
from tessera.session import fresh_path

CHANGES = "op string, source string, lang string, tokenizer_version string, n_tokens long, old_n_tokens long"


def test_totals_follow_inserts_revisions_and_deletes(spark):
    store = fresh_path(spark, "totals-test")
    first = spark.createDataFrame([("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None),
                                   ("insert", None, None, "v1", None, None), ("insert", "b", "de", "v1", 7, None)], CHANGES)
    second = spark.createDataFrame([("revise", "a", "en", "v1", 12, 10), ("delete", "b", "de", "v1", 7, None)], CHANGES)
    token_counts.commit_batch(first, store, 1)
    token_counts.commit_batch(second, store, 2)
    want = {("a", "en", "v1", 2, 17), (None, None, "v1", 1, 0)}
    assert set(map(tuple, token_counts.totals(spark, store).collect())) == want
    token_counts.commit_batch(second, store, 2)
    assert set(map(tuple, token_counts.totals(spark, store).collect())) == want


def test_the_first_commit_of_a_batch_counts(spark):
    store = fresh_path(spark, "totals-test")
    assert token_counts.totals(spark, store).count() == 0
    for tokens in (10, 99, 5, 70):
        token_counts.commit_batch(spark.createDataFrame([("insert", "a", "en", "v1", tokens, None)], CHANGES), store, 3)
        assert [r["n_tokens"] for r in token_counts.totals(spark, store).collect()] == [10]


def test_long_white_space_is_counted(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    assert token_counts.count_tokens(docs).first()["n_tokens"] == 1_000_001


def test_stored_documents_come_in_by_changes(spark, tables_small, monkeypatch):
    commits, commit = [], token_counts.commit_batch

    def noted(changes, store, batch_id):
        commits.append((batch_id, {r["op"] for r in changes.select("op").distinct().collect()}))
        commit(changes, store, batch_id)

    monkeypatch.setattr(token_counts, "commit_batch", noted)
    got = token_counts.document_token_totals(spark, tables_small).select("source", "lang", "n_docs", "n_tokens")
    counted = token_counts.count_tokens(spark.read.parquet(f"{tables_small}/documents.parquet"))
    want = counted.groupBy("source", "lang").agg({"*": "count", "n_tokens": "sum"}).select("source", "lang", "count(1)", "sum(n_tokens)")
    assert set(map(tuple, got.collect())) == set(map(tuple, want.collect()))
    assert commits == [(0, {"insert"}), (1, {"revise"}), (2, {"delete", "insert"}), (2, {"delete", "insert"})]


def test_unknown_changes_are_refused(spark):
    rows = spark.createDataFrame([("upsert", "a", "en", "v1", 1, None)], CHANGES)
    with pytest.raises(Exception, match="unknown change"):
        token_counts.signed_totals(rows).collect()


def test_odd_documents(odd_docs, no_docs):
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(odd_docs).collect()}
    assert counts[5] == counts[6] == 0 and counts[9] > 30000
    assert token_counts.count_tokens(no_docs).count() == 0
