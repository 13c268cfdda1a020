import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives

SCHEMA = "vec_id long, label long, vector array<double>"


def by_hand(rows, anchors, positives=5, negatives=3):
    found = set()
    for anchor, label, vector in rows:
        if anchor % anchors:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("spread, copies", [(2, 0), (40, 0), (40, 120)])
def test_equal_to_scoring_every_row(spark, monkeypatch, spread, copies):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "SET_ANCHORS", 12)
    rng = np.random.default_rng(4)
    centres = rng.integers(-spread, spread + 1, (4, 6)) * 3
    kinds = rng.integers(0, 4, 400)
    vectors = centres[kinds] + rng.integers(-spread, spread + 1, (400, 6))
    vectors[100:100 + copies] = vectors[100]
    labels = np.where(rng.random(400) < 0.2, rng.integers(0, 4, 400), kinds)
    rows = [(i, int(label), [float(x) for x in v]) for i, (label, v) in enumerate(zip(labels, vectors))]
    table = spark.createDataFrame(rows + rows[:50], SCHEMA)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = by_hand(rows, 10)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 100 and got.count() == len(want)


def test_bounds_save_scores():
    """Rows in tight groups: most of them can't reach the best of an anchor's own label."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(8, 16))[rng.integers(0, 8, 600)] * 1000 + rng.normal(size=(600, 16)) * 20
    order, parent, edge = hard_negatives.spanning_tree(points[:80])
    assert sorted(order) == list(range(80)) and (parent[1:] < np.arange(1, 80)).all()
    anchors = points[:80][order]
    np.testing.assert_allclose(edge[1:], np.linalg.norm(anchors[1:] - anchors[parent[1:]], axis=1), atol=1e-3)
    bounds = hard_negatives.TreeBounds(points, anchors, parent, edge)
    for i in range(80):
        low, high = bounds.visit(i)
        exact = points @ anchors[i]
        assert (low <= exact + 1e-3).all() and (exact <= high + 1e-3).all()
        bounds.score(i, high >= np.sort(low)[-5])
    assert bounds.rescored < 0.6 * 80 * 600


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 1.0]), (1, None, [9.0, 9.0]), (2, 1, None), (3, 1, []), (None, 1, [1.0, 1.0]), (4, 1, [5.0, 5.0]), (5, 2, [4.0, 4.0]),
            (6, 2, [7.0]), (7, 2, [3.0, 2.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 4, 1, 5, 10, 8), (0, 4, 2, 7, 10, 5)]
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
