"""Models: a flight-delay decision tree and a movie recommender."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import int_text
from tessera.operators import ml as M
from tessera.operators.relational import lookup_join
from tessera.session import fresh_path, shared_dir
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

DELAY_THRESHOLD = 40.0
ON_TIME_FRACTION = 0.15
SAMPLE_SEED = 17
TREE_TEST_FRACTION = 0.3
TREE_SPLIT_SEED = 23
TREE_DEPTH = 9
TREE_BINS = 7000
TREE_FOLD_SEED = 31
FEATURES = ("dofm0", "dofw0", "crsdep", "crsarr", "carrier_index", "crselapsedtime",
            "origin_index", "dest_index")
CATEGORICAL = (0, 1, 4, 6, 7)

RATING_TEST_FRACTION = 0.2
RATING_SEED = 0
ALS_RANK = 20
ALS_ITERATIONS = 10
ALS_REG = 0.01
ALS_SEED = 0
RECOMMEND_USER = 1
RECOMMEND_K = 10


def delay_rows(flights: DataFrame) -> DataFrame:
    """Flights usable for delay prediction, with the label and the eight
    numeric features as columns (categorical codes indexed)."""
    needed = ["depdelaymins", "crsdeptime", "crsarrtime", "crselapsedtime", "dofm", "dofw",
              "carrier", "origin", "dest"]
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    dofm, dofw = int_text("dofm", "int"), int_text("dofw", "int")
    kept = flights.where(cond & dofm.isNotNull() & dofw.isNotNull()).select(
        F.when(F.col("depdelaymins") > DELAY_THRESHOLD, 1.0).otherwise(0.0).alias("label"),
        (dofm - 1).cast("double").alias("dofm0"), (dofw - 1).cast("double").alias("dofw0"),
        F.col("crsdeptime").cast("bigint").cast("double").alias("crsdep"),
        F.col("crsarrtime").cast("bigint").cast("double").alias("crsarr"),
        "carrier", F.col("crselapsedtime").cast("double").alias("crselapsedtime"), "origin", "dest")
    indexed, _ = M.index_categories(kept, ["carrier", "origin", "dest"])
    return indexed.select("label", *FEATURES)


def as_feature_array(rows: DataFrame) -> DataFrame:
    return rows.select("label", F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def flight_delay_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label (departure delay over 40 minutes) and eight features per flight."""
    return as_feature_array(delay_rows(read_table(spark, tables_dir, "flights")))


def downsample(rows: DataFrame) -> DataFrame:
    """Keep every delayed flight and about 15% of on-time flights."""
    return M.downsample_class(rows, "label", {0.0: ON_TIME_FRACTION}, SAMPLE_SEED,
                              cols=["label", *FEATURES])


def delay_class_downsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebalanced delay data."""
    return as_feature_array(downsample(delay_rows(read_table(spark, tables_dir, "flights"))))


def _tree_input(split: DataFrame) -> DataFrame:
    """Feature vectors of rows tagged ``train`` or ``test``, the categorical features marked nominal.

    Categories are numbered over the training rows only, the most frequent first,
    so there are never more of them than rows to train on.  A category that only
    test rows have counts as the most frequent one.
    """
    from pyspark.ml.feature import StringIndexer

    names = [FEATURES[i] for i in CATEGORICAL]
    indexer = StringIndexer(inputCols=names, outputCols=[f"{n}_level" for n in names],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    model = indexer.fit(split.where(F.col("split") == "train"))
    levels = dict(zip(names, map(len, model.labelsArray)))
    cols = []
    for name in FEATURES:
        if name in levels:
            level = F.col(f"{name}_level")
            cols.append(M.nominal(F.when(level < levels[name], level).otherwise(0.0), name, levels[name]))
        else:
            cols.append(M.numeric(F.col(name), name))
    return M.assemble(model.transform(split).select("label", "split", *cols), FEATURES)


def grow_delay_tree(train: DataFrame):
    """Two-class tree: Gini impurity, depth up to 9 and up to 7000 bins."""
    from pyspark.ml.classification import DecisionTreeClassifier

    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", impurity="gini", maxDepth=TREE_DEPTH,
                                  maxBins=TREE_BINS, seed=0)
    return tree.fit(train)


def delay_tree_train_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the delay tree on 70% of the rebalanced data; count errors on the rest.

    The rebalancing precedes the split, so the test part is rebalanced too.  The
    tree is pruned by what the training part tells.  The learned rules are printed
    and logged, and the model is saved.
    """
    rows = downsample(delay_rows(read_table(spark, tables_dir, "flights")))
    shared_dir(spark)
    vec = _tree_input(M.hash_split(rows, TREE_TEST_FRACTION, TREE_SPLIT_SEED, cols=["label", *FEATURES])).checkpoint()
    train = vec.where(F.col("split") == "train")
    model = M.fit_pruned(train, grow_delay_tree, TREE_FOLD_SEED)
    log.info("delay tree rules:\n%s", model.toDebugString)
    print(model.toDebugString)
    model.write().save(fresh_path(spark, "delay-tree"))
    return M.classification_errors(model.transform(vec.where(F.col("split") == "test")))


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def split_ratings(df: DataFrame) -> DataFrame:
    """Every rating tagged train or test (20%), repeatably from its own values."""
    return M.hash_split(df, RATING_TEST_FRACTION, RATING_SEED,
                        cols=["user_id", "movie_id", "rating", "rated_at"])


def ratings_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings split repeatably into about 80% training and 20% test rows."""
    return split_ratings(ratings(spark, tables_dir)).select(
        "user_id", "movie_id", "rating", "rated_at", "split")


def train_recommender(train: DataFrame):
    """Explicit-feedback ALS: rank 20, 10 iterations, regularisation 0.01."""
    from pyspark.ml.recommendation import ALS

    als = ALS(rank=ALS_RANK, maxIter=ALS_ITERATIONS, regParam=ALS_REG, userCol="user_id",
              itemCol="movie_id", ratingCol="rating", coldStartStrategy="drop", seed=ALS_SEED,
              nonnegative=False, implicitPrefs=False)
    return als.fit(train)


def trained_recommender(spark: SparkSession, tables_dir: str):
    """A recommender trained on the stored ratings, with its training and test rows.

    The split is written to the shared folder first so training and scoring
    read fixed rows and a lost executor never re-derives them.
    """
    split = split_ratings(ratings(spark, tables_dir)).select("user_id", "movie_id", "rating", "split")
    path = fresh_path(spark, "ratings-split")
    split.write.parquet(path)
    rows = spark.read.parquet(path)
    train, test = (rows.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    model = train_recommender(train)
    model.write().save(fresh_path(spark, "recommender"))
    return model, train, test


def scored_test_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test ratings whose user and movie occur in training, with predictions."""
    model, _, test = trained_recommender(spark, tables_dir)
    return model.transform(test).select(
        F.col("user_id").cast("bigint").alias("user_id"), F.col("movie_id").cast("bigint").alias("movie_id"),
        "rating", F.col("prediction").cast("double").alias("predicted"))


def recommender_train_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored test rows and their mean absolute error."""
    return scored_test_ratings(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.abs(F.col("rating") - F.col("predicted"))).alias("mae"))


def rating_false_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test ratings of at most 1 that the model predicts at 4 or more."""
    return scored_test_ratings(spark, tables_dir).where(
        (F.col("rating") <= 1) & (F.col("predicted") >= 4))


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 movies for the most active user, with titles; already rated
    movies are not excluded."""
    model, _, _ = trained_recommender(spark, tables_dir)
    users = spark.createDataFrame([(RECOMMEND_USER,)], "user_id bigint")
    recs = model.recommendForUserSubset(users, RECOMMEND_K).select(
        F.posexplode("recommendations").alias("pos", "r"))
    top = recs.select((F.col("pos") + 1).cast("int").alias("rank"),
                      F.col("r.movie_id").cast("bigint").alias("movie_id"),
                      F.col("r.rating").cast("double").alias("predicted"))
    movies = read_table(spark, tables_dir, "movies").select("movie_id", "title")
    named = movies.join(F.broadcast(top.select("movie_id")), "movie_id", "left_semi")
    return lookup_join(top, named, "movie_id").select("rank", "movie_id", "title", "predicted") \
        .orderBy("rank")


FLIGHT_DELAY_FEATURES_SQL = """
WITH k AS (
  SELECT * FROM flights
  WHERE depdelaymins IS NOT NULL AND crsdeptime IS NOT NULL AND crsarrtime IS NOT NULL
    AND crselapsedtime IS NOT NULL AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND regexp_matches(dofm, '^[+-]?[0-9]+$') AND regexp_matches(dofw, '^[+-]?[0-9]+$'))
SELECT CASE WHEN depdelaymins > 40 THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
       [CAST(dofm AS INTEGER) - 1, CAST(dofw AS INTEGER) - 1, trunc(crsdeptime), trunc(crsarrtime),
        dense_rank() OVER (ORDER BY carrier) - 1, crselapsedtime,
        dense_rank() OVER (ORDER BY origin) - 1, dense_rank() OVER (ORDER BY dest) - 1]::DOUBLE[] AS features
FROM k"""
