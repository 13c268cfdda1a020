import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import models as mo
from tests.oracle import assert_same_rows


def test_flight_delay_features_match_sql(spark, tables):
    assert_same_rows(mo.flight_delay_features(spark, tables), tables, mo.FLIGHT_DELAY_FEATURES_SQL)


def test_flight_delay_features_on_odd_rows(spark, tables_odd):
    assert_same_rows(mo.flight_delay_features(spark, tables_odd), tables_odd, mo.FLIGHT_DELAY_FEATURES_SQL)


@pytest.fixture(scope="module")
def tables_large():
    from tests.conftest import data_root
    return os.path.join(data_root(), "sf0.1")


def test_downsample_keeps_delays_and_about_15_percent(spark, tables_large):
    rows = mo.flight_delay_features(spark, tables_large)
    kept = mo.delay_class_downsample(spark, tables_large)
    on_time = rows.where(F.col("label") == 0.0).count()
    assert on_time >= 10_000
    assert kept.where(F.col("label") == 1.0).count() == rows.where(F.col("label") == 1.0).count()
    share = kept.where(F.col("label") == 0.0).count() / on_time
    assert abs(share - 0.15) <= 0.01
    again = mo.delay_class_downsample(spark, tables_large).repartition(7)
    assert kept.exceptAll(again).count() == 0


def test_delay_tree_errors_obey_laws(spark, tables_large):
    row = mo.delay_tree_train_eval(spark, tables_large).collect()[0]
    assert row.wrong == row.false_positives + row.false_negatives
    assert row.test_rows > 0
    assert row.wrong_rate == pytest.approx(row.wrong / row.test_rows)
    assert row.fp_rate == pytest.approx(row.false_positives / row.test_rows)


def test_delay_tree_beats_the_rarer_label_share(spark, tables_large):
    folder = tables_large
    row = mo.delay_tree_train_eval(spark, folder).collect()[0]
    rows = mo.delay_rows(spark.read.parquet(os.path.join(folder, "flights.parquet")))
    split = mo.M.hash_split(mo.downsample(rows), mo.TREE_TEST_FRACTION, mo.TREE_SPLIT_SEED,
                            cols=["label", *mo.FEATURES])
    test = split.where(F.col("split") == "test")
    positives = test.where(F.col("label") == 1.0).count()
    rarer = min(positives, test.count() - positives) / test.count()
    assert row.wrong_rate < rarer


def test_pruning_keeps_what_the_label_depends_on(spark):
    """Made-up rows: the label follows one feature and is often wrong, which a deep tree learns by heart."""
    from pyspark.ml.classification import DecisionTreeClassifier

    noise = F.when(mo.M.row_uniform(["id"], 1) < 0.2, 1.0).otherwise(0.0)
    rows = spark.range(3000).withColumn("x", F.pmod("id", F.lit(10)).cast("double")).withColumn(
        "y", F.pmod(F.xxhash64("id"), F.lit(1000)).cast("double")).withColumn(
        "label", F.abs(F.when(F.col("x") < 4, 1.0).otherwise(0.0) - noise))
    rows = mo.M.assemble(rows, ["x", "y"]).checkpoint()
    fit = DecisionTreeClassifier(maxDepth=8, seed=0).fit
    whole = mo.M.PrunableTree(spark, fit(rows))
    assert whole.model.numNodes > 40 and max(whole.strengths) == whole.strengths[0]
    for strength in (0.0, whole.strengths[0] / 2, 1.0):
        model = whole.pruned(strength)
        wrong = model.transform(rows).where("prediction != label").count()
        assert [wrong] == whole.errors(rows, [strength])
    assert model.numNodes == 1 and mo.M.fit_pruned(rows, fit, 5).toDebugString.count("Predict") == 2


def test_ratings_split_is_repeatable_and_sized(spark, tables):
    split = mo.ratings_split(spark, tables)
    total = split.count()
    assert total == spark.read.parquet(os.path.join(tables, "ratings.parquet")).count()
    assert total >= 10_000
    share = split.where(F.col("split") == "test").count() / total
    assert abs(share - 0.2) <= 0.01
    assert split.exceptAll(mo.ratings_split(spark, tables).repartition(5)).count() == 0


def test_recommender_beats_the_mean(spark, tables):
    row = mo.recommender_train_eval(spark, tables).collect()[0]
    _, train, _ = mo.trained_recommender(spark, tables)
    mean = train.agg(F.avg("rating")).collect()[0][0]
    scored = mo.scored_test_ratings(spark, tables)
    baseline = scored.agg(F.avg(F.abs(F.col("rating") - F.lit(mean)))).collect()[0][0]
    assert row.scored == scored.count() > 0
    assert row.mae < baseline


def test_recommendations_and_false_positives(spark, tables):
    recs = mo.movie_recommendations(spark, tables).collect()
    assert [r["rank"] for r in recs] == list(range(1, 11))
    assert len({r.movie_id for r in recs}) == 10
    assert all(a.predicted >= b.predicted for a, b in zip(recs, recs[1:]))
    fps = mo.rating_false_positives(spark, tables)
    assert fps.where((F.col("rating") > 1) | (F.col("predicted") < 4)).count() == 0
    low = mo.scored_test_ratings(spark, tables).where(F.col("rating") <= 1).count()
    assert fps.count() <= low


def test_a_new_model_follows_new_ratings(spark, tables_small, tmp_path):
    ratings = spark.read.parquet(os.path.join(tables_small, "ratings.parquet"))
    target = f"{tmp_path}/ratings.parquet"
    ratings.write.parquet(target)
    before = mo.recommender_train_eval(spark, str(tmp_path)).first()
    ratings.withColumn("rated_at", F.col("rated_at") + 1).write.mode("append").parquet(target)
    assert mo.recommender_train_eval(spark, str(tmp_path)).first()["scored"] > before["scored"]
