import numpy as np
import pytest

from tessera.llm import topk


def by_hand(ids, vectors, queries, k):
    rows = set()
    for q in queries:
        scored = sorted((-int(v @ vectors[ids.index(q)]), i) for i, v in zip(ids, vectors) if i != q)
        rows |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return rows


@pytest.mark.parametrize("spread", [1, 20])
def test_best_products_with_ties_and_copies(spark, monkeypatch, spread):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 7)
    vectors = np.random.default_rng(3).integers(-spread, spread + 1, (300, 5))
    vectors[100:200] = vectors[100]
    table = spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    queries = table.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    got = topk.top_inner_products(table, queries, 6)
    assert {(r[0], r[1], r[2], int(r[3])) for r in got.collect()} == by_hand(list(range(300)), vectors, range(0, 300, 20), 6)


def test_repeated_rows_count_once(spark):
    rows = [(i, [float(i % 7), float(i % 3)]) for i in range(40)]
    once = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    again = once.unionByName(once)
    got, want = (topk.top_inner_products(t, t.withColumnRenamed("vec_id", "query_id"), 5).collect() for t in (again, once))
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and len(want) == 200


def test_every_vector_of_an_id_counts(spark):
    rows = [(1, [1.0, 0.0]), (6, [2.0, 1.0]), (6, [90.0, 90.0]), (6, [90.0, 90.0]), (7, [3.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = topk.top_inner_products(vectors, vectors.where("vec_id < 7").withColumnRenamed("vec_id", "query_id"), 2).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 6, 90.0), (1, 2, 7, 3.0), (6, 1, 6, 270.0), (6, 1, 7, 540.0),
                                       (6, 2, 6, 270.0), (6, 2, 7, 9.0)]


def test_unusable_vectors_and_few_candidates(spark):
    rows = [(0, [1.0, 0.5]), (1, [float("nan"), 1.0]), (2, None), (3, [None, 1.0]), (4, [float("inf"), 0.0]), (5, [0.25, -0.01]),
            (6, [1.0]), (7, []), (None, [1.0, 1.0])]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = topk.top_inner_products(vectors, vectors.withColumnRenamed("vec_id", "query_id"), 3).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 5, 64.0 * 16 - 32), (5, 1, 0, 64.0 * 16 - 32)]
    assert topk.top_inner_products(vectors.limit(0), vectors.limit(0).withColumnRenamed("vec_id", "query_id"), 3).count() == 0
