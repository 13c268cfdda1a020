"""Movie rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import lookup_join, top_k
from tessera.operators.similarity import similar_items
from tessera.operators.stats import distinct_counts, size_stats
from tessera.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch.  At 1% the allowed
# 2^12 buckets: a standard error of about 1.6%.
APPROX_LOG_BUCKETS = 12
# A user likes a movie from this rating on.
LIKED_RATING = 4


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def ratings_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ratings, distinct raters and distinct rated movies."""
    return distinct_counts(ratings(spark, tables_dir), {"user_id": "users", "movie_id": "movies"}, "ratings")


RATINGS_OVERVIEW_SQL = """
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM ratings
"""


def movie_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated movie: title, highest and lowest rating and distinct raters,
    most raters first.

    Ratings are reduced per (movie, user) and then per movie before the join,
    so the join sees one row per movie; the titles are broadcast only after a
    size check.
    """
    per_user = ratings(spark, tables_dir).groupBy("movie_id", "user_id").agg(
        F.max("rating").alias("hi"), F.min("rating").alias("lo"))
    per_movie = per_user.groupBy("movie_id").agg(
        F.max("hi").alias("max_rating"), F.min("lo").alias("min_rating"),
        F.count(F.lit(1)).alias("raters"))
    titled = lookup_join(per_movie, movies(spark, tables_dir).select("movie_id", "title"),
                         "movie_id", "inner")
    return titled.select("movie_id", "title", "max_rating", "min_rating", "raters") \
        .orderBy(F.desc("raters"), F.asc("movie_id"))


MOVIE_RATING_SUMMARY_SQL = """
SELECT r.movie_id, m.title, max(rating) AS max_rating, min(rating) AS min_rating,
       count(DISTINCT user_id) AS raters
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
GROUP BY r.movie_id, m.title ORDER BY raters DESC, r.movie_id
"""


def most_active_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 users with the most rating rows."""
    counts = ratings(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"))
    return top_k(counts, [F.desc("ratings"), F.asc("user_id")], 10)


MOST_ACTIVE_RATERS_SQL = """
SELECT user_id, count(*) AS ratings FROM ratings GROUP BY user_id
ORDER BY ratings DESC, user_id LIMIT 10
"""


def ratings_per_user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest, mean and largest number of ratings per user."""
    counts = ratings(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return size_stats(counts, "n", "ratings")


RATINGS_PER_USER_STATS_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id)
SELECT min(n) AS min_ratings, avg(n) AS avg_ratings, max(n) AS max_ratings FROM c
"""


def approx_raters_per_movie(spark: SparkSession, tables_dir: str,
                            log_buckets: int = APPROX_LOG_BUCKETS) -> DataFrame:
    """Approximate distinct raters per movie with a HyperLogLog sketch, which is small for a small group.

    Sketches merge before the shuffle, so a hugely popular movie costs one
    sketch per task; the estimate does not depend on row order.
    """
    return ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).alias("approx_raters"))


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every movie the ten that its fans also like most, with titles.

    A user's latest rating of a movie counts, and of several at that time the highest.
    """
    latest = ratings(spark, tables_dir).groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("latest"))
    likes = latest.where(F.col("latest.rating") >= LIKED_RATING).select(
        F.col("user_id").alias("user"), F.col("movie_id").alias("item"))
    found = similar_items(likes, 10).select(F.col("item").alias("movie_id"), "rank", F.col("other").alias("similar_id"),
                                            "shared", "similarity")
    titles = movies(spark, tables_dir).select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return lookup_join(found, titles, "similar_id").select(
        "movie_id", "rank", "similar_id", "similar_title", "shared", "similarity")


SIMILAR_MOVIES_SQL = """
WITH likes AS (
  SELECT user_id, movie_id FROM ratings GROUP BY user_id, movie_id HAVING arg_max(rating, (rated_at, rating)) >= 4),
fans AS (SELECT movie_id, count(*) AS fans FROM likes GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS shared
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (
  SELECT p.*, p.shared / (f.fans + g.fans - p.shared) AS similarity
  FROM pairs p JOIN fans f ON p.movie_id = f.movie_id JOIN fans g ON p.similar_id = g.movie_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, shared DESC, similar_id) AS rank FROM scored)
SELECT r.movie_id, CAST(rank AS INTEGER) AS rank, similar_id, m.title AS similar_title, shared, similarity
FROM ranked r LEFT JOIN movies m ON m.movie_id = similar_id WHERE rank <= 10"""
