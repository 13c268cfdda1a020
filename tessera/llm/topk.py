"""Exact search for the highest inner products, in three phases with a uniform threshold.

A vector's score is the sum of its scores in a few lists, one per slice of the
dimensions.  First, each block of vectors gives the best entries of each list, and
their totals yield a cutoff that the k-th best score can't be below.  Then every
block gets the cutoffs: an entry can only reach the cutoff in total if it reaches an
equal share of it in at least one list, so only such entries are collected.  Last,
their totals are resolved exactly and ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.common import written
from tessera.session import ship_package
from tessera.sources.tables import read_table

LISTS = 2
#: Vectors and queries that meet in one group.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def distinct_rows(vectors: pa.Table) -> pa.Table:
    """The rows in order of id, those that repeat both id and vector only once."""
    ids = vectors["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        matrix = _matrix(vectors["vector"])
        order = np.lexsort((*matrix.T[::-1], ids))
        new = (np.diff(ids[order]) != 0) | (matrix[order[1:]] != matrix[order[:-1]]).any(axis=1)
        order = order[np.concatenate([[True], new])]
    return vectors.take(pa.array(order))


def _list_scores(vectors: pa.Table, queries: pa.Table, lists: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The vectors' ids, and per list a matrix of scores by query and vector; a query's own row has none."""
    ids, v, q = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"]), _matrix(queries["vector"])
    row, place = np.nonzero(queries["query_id"].to_numpy()[:, None] == ids)
    same = (q[row] == v[place]).all(axis=1)
    own = row[same], place[same]
    scores = []
    for part in np.array_split(np.arange(v.shape[1]), lists):
        score = q[:, part] @ v[:, part].T
        score[own] = -np.inf
        scores.append(score)
    return ids, scores


def best_of_lists(vectors: pa.Table, queries: pa.Table, k: int, lists: int) -> pa.Table:
    """Per query the k highest totals among the k best entries of each list."""
    ids, scores = _list_scores(vectors, queries, lists)
    k = min(k, len(ids))
    best = np.sort(np.concatenate([np.argpartition(-s, k - 1, axis=1)[:, :k] for s in scores], axis=1), axis=1)
    totals = sum(np.take_along_axis(s, best, axis=1) for s in scores)
    totals[:, 1:][best[:, 1:] == best[:, :-1]] = -np.inf
    totals = -np.sort(-totals, axis=1)[:, :k]
    row, place = np.nonzero(np.isfinite(totals))
    return pa.table({"query": queries["query"].to_numpy()[row], "score": totals[row, place]})


def sufficient_entries(vectors: pa.Table, queries: pa.Table, k: int, lists: int) -> pa.Table:
    """Entries whose total reaches the query's cutoff, at most the k best of each query."""
    ids, scores = _list_scores(vectors, queries, lists)
    cutoff = queries["cutoff"].to_numpy()[:, None]
    enough = np.zeros(scores[0].shape, dtype=bool)
    for score in scores:
        enough |= score >= cutoff / lists
    row, place = np.nonzero(enough)
    totals = sum(s[row, place] for s in scores)
    reached = np.isfinite(totals) & (totals >= cutoff[row, 0])
    row, place, totals = row[reached], place[reached], totals[reached]
    order = np.lexsort((place, -totals, row))
    row, place, totals = row[order], place[order], totals[order]
    first = np.searchsorted(row, row)
    top = np.arange(len(row)) - first < k
    return pa.table({"query": queries["query"].to_numpy()[row[top]], "query_id": queries["query_id"].to_numpy()[row[top]],
                     "vec_id": ids[place[top]], "score": totals[top]})


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, lists: int = LISTS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the k best vectors of each query.

    ``vectors`` holds ``vec_id`` and ``vector``, ``queries`` ``query_id`` and ``vector``,
    both arrays of finite doubles.  A row isn't its own neighbour; ties go to the
    smaller ``vec_id``; a query with fewer than k candidates gets all of them.  Rows
    that repeat both id and vector count once; different vectors of one id are
    candidates, and queries with ranks of their own, each for itself.  Only vectors of
    the query's length are compared.  Scores are exact while they and their parts are
    whole numbers below 2^53.
    """
    ship_package(vectors.sparkSession)
    vectors = written(vectors.select("vec_id", "vector"), "search-vectors")
    queries = written(queries.select("query_id", "vector").distinct()
                      .select(F.monotonically_increasing_id().alias("query"), "query_id", "vector"), "search-queries")
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    sets = max(1, -(-queries.count() // BLOCK_QUERIES))
    key = ["dims", "block", "query_set"]

    def dealt(parts: int, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")

    def repeated(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    placed = (vectors.select(F.size("vector").alias("dims"), dealt(blocks, "vec_id", "vector").alias("block"),
                             repeated(sets).alias("query_set"), "vec_id", "vector").groupBy(*key))

    def asked(table: DataFrame) -> DataFrame:
        return table.select(F.size("vector").alias("dims"), dealt(sets, "query").alias("query_set"),
                            repeated(blocks).alias("block"), *table.columns)

    def gather(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows or not left["dims"][0].as_py():
            return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return best_of_lists(distinct_rows(left), right, k, lists)

    def collect(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows or not left["dims"][0].as_py():
            return pa.table({"query": pa.array([], pa.int64()), "query_id": pa.array([], pa.int64()),
                             "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return sufficient_entries(distinct_rows(left), right, k, lists)

    gathered = placed.cogroup(asked(queries).groupBy(*key)).applyInArrow(gather, "query long, score double")
    place = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score")))
    cutoffs = (gathered.withColumn("place", place).where(F.col("place") == k)
               .select("query", F.col("score").alias("cutoff")))
    limited = written(queries.join(cutoffs, "query", "left").select(
        "query", "query_id", "vector", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff")), "search-cutoffs")
    entries = placed.cogroup(asked(limited).groupBy(*key)).applyInArrow(
        collect, "query long, query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return entries.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: float = 64.0, *others: Column) -> DataFrame:
    """``vec_id``, ``others`` and ``vector``, each component floored after scaling; unusable vectors are left out.

    Unusable are null vectors and those with a null, infinite or undefined component.
    """
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(usable & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), *others, F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth stored vector."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    queries = vectors.where(F.col("vec_id") % 20 == 0).withColumnRenamed("vec_id", "query_id")
    return top_inner_products(vectors, queries, 20).withColumn("score", F.col("score").cast("long"))
