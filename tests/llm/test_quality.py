import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import quality_classifier, quality_rules
from tests.conftest import data_root
from tests.llm.conftest import prose


def test_scores_tell_held_out_labels_apart(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_classifier.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = (rows[rows["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.93
    assert (rows["predicted"] == rows["quality"]).mean() > 0.94
    assert rows[rows["quality"] == 1]["predicted"].mean() > 0.98


def test_positive_labels_are_enough(spark):
    """Without any label of a poor text, most poor texts are still told from the good ones."""
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = quality_classifier.held_out()
    model = quality_classifier.train(docs.where(~held_out), labels.where(~held_out & (F.col("quality") == 1)))
    rows = quality_classifier.score_documents(docs.where(held_out), model).join(labels, "doc_id").toPandas()
    good, bad = (rows[rows["quality"] == q]["quality_score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.97 and (good >= 0.5).mean() > 0.98 and (bad >= 0.5).mean() < 0.2


@pytest.mark.parametrize("share", [0.2, 0.6, 0.9])
def test_share_of_positives(share):
    rng = np.random.default_rng(3)
    good, poor = rng.normal(70, 10, 60000), rng.normal(35, 10, 40000)
    mixed = np.concatenate([good[:int(40000 * share)], poor[:int(40000 * (1 - share))]])
    counts = [np.histogram(x, bins=100, range=(0, 100))[0] for x in (good[40000:], mixed)]
    assert quality_classifier.positive_share(*counts) == pytest.approx(share, abs=0.03)


def test_sums_over_tasks_are_those_of_all_texts(spark, odd_docs):
    texts = [(r["text"] or "").encode() for r in odd_docs.collect()]
    got, want = quality_classifier._sum_features(odd_docs.repartition(5)), quality_classifier.moments_of(
        np.array([quality_classifier.features(t) for t in texts], dtype=np.float64))
    assert got.rows == want.rows
    np.testing.assert_allclose(got.means, want.means, atol=1e-6)
    np.testing.assert_allclose(got.products, want.products, atol=1e-6)


def test_classifier_bears_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (8, 0), (None, 1), (3, None)], "doc_id long, quality int")
    for model in (quality_classifier.train(odd_docs, labels), quality_classifier.train(no_docs, labels),
                  quality_classifier.train(odd_docs, labels.limit(0))):
        scores = [r["quality_score"] for r in quality_classifier.score_documents(odd_docs, model).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
        assert quality_classifier.keep_good_documents(odd_docs, model).columns == odd_docs.columns


def repeats_by_hand(words: list[bytes]) -> int:
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return len(inside)


@pytest.mark.parametrize("text", ["", "a b c", "a a a a", "a b c a b c", "x a b c y a b c z", "a b a b a b c", "one two three four five"])
def test_repeated_words(text):
    words = text.encode().split()
    assert quality_rules.repeated_words(words) == repeats_by_hand(words)


def test_lines_go_before_documents():
    text = prose(5, 120) + "\nHome | News | Sport | Weather | About\nWe use cookies. Accept all cookies\n" + prose(6, 80)
    clean, lost = quality_rules.clean_lines(text.encode())
    assert clean.decode() == prose(5, 120) + "\n" + prose(6, 80) and lost > 0
    assert quality_rules.judge(text.encode())[6]
    shouted = "\n".join(prose(i, 30).upper().replace(" ", "!! ") for i in range(5))
    assert not quality_rules.judge(shouted.encode())[6]


def test_rules_bear_odd_documents(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in quality_rules.clean_documents(odd_docs).collect()}
    assert rows[5]["n_words"] == 0 and rows[5]["base_failed"] and not rows[5]["kept"]
    assert rows[8]["word_chars"] == 50000 and rows[1]["kept"] and rows[1]["clean_text"] == prose(2, 300)
    assert quality_rules.clean_documents(no_docs).count() == 0
