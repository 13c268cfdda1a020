"""Hard negatives for contrastive training, found exactly with spanning-tree bounds.

An anchor's hard negatives are rows of other labels that score nearly as high as one
of its positives.  Anchors are joined by a minimum spanning tree.  Where an anchor's
score with a row is known, that of a neighbouring anchor in the tree can differ by at
most the distance between the two anchors times the row's length.  So each anchor
inherits bounds from its parent, and only rows whose bounds reach into a wanted range
of scores are scored again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.common import written
from tessera.session import ship_package

#: Rows and anchors that meet in one group.
BLOCK_ROWS = 4096
SET_ANCHORS = 512


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, parent and edge length of a minimum spanning tree; parents come before their children.

    ``parent`` gives the parent's place in the order, -1 for the root.
    """
    n = len(points)
    order, parent, edge = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    squares = (points**2).sum(axis=1)
    near, link = np.full(n, np.inf), np.full(n, -1)
    at = 0
    for place in range(n):
        order[place], parent[place] = at, link[at]
        edge[place] = np.sqrt(near[at]) if place else 0.0
        near[at] = np.nan
        distance = np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0)
        closer = distance < near
        near[closer], link[closer] = distance[closer], place
        if place + 1 < n:
            at = int(np.nanargmin(near))
    return order, parent, edge


def _kth_highest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


class TreeBounds:
    """Bounds of the scores of a block of rows with anchors that are visited in tree order."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray):
        self.rows, self.anchors, self.parent, self.edge = rows, anchors, parent, edge
        self.lengths = np.sqrt((rows**2).sum(axis=1))
        self.low = np.empty((len(anchors), len(rows)))
        self.high = np.empty((len(anchors), len(rows)))
        self.rescored = 0

    def visit(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the i-th anchor from its parent's; the root is scored in full."""
        low, high = self.low[i], self.high[i]
        if self.parent[i] < 0:
            low[:] = high[:] = self.rows @ self.anchors[i]
            self.rescored += len(low)
        else:
            # A little is added for the rounding of roots; scores are whole numbers.
            reach = self.edge[i] * self.lengths * (1 + 1e-9) + 0.25
            low[:] = self.low[self.parent[i]] - reach
            high[:] = self.high[self.parent[i]] + reach
        return low, high

    def score(self, i: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the wanted rows, which tighten the bounds handed on."""
        low, high = self.low[i], self.high[i]
        open_rows = np.flatnonzero(wanted & (low != high))
        low[open_rows] = high[open_rows] = self.rows[open_rows] @ self.anchors[i]
        self.rescored += len(open_rows)
        places = np.flatnonzero(wanted)
        return places, low[places]


def _best(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k highest scores, ties to the smaller id."""
    enough = np.flatnonzero(scores >= _kth_highest(scores, k))
    return enough[np.lexsort((ids[places[enough]], -scores[enough]))[:k]]


def _bounds(rows: pa.Table, anchors: pa.Table) -> TreeBounds:
    return TreeBounds(_matrix(rows["vector"]), _matrix(anchors["vector"]), anchors["parent"].to_numpy(),
                      anchors["edge"].to_numpy())


def positives_in_block(rows: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """Each anchor's k best rows of its own label among the block's rows, but for the anchor itself."""
    anchors = anchors.sort_by("place")
    bounds = _bounds(rows, anchors)
    ids, labels, row = (rows[c].to_numpy() for c in ("vec_id", "label", "row"))
    found = []
    for i, (anchor, label) in enumerate(zip(anchors["anchor"].to_pylist(), anchors["anchor_label"].to_pylist())):
        low, high = bounds.visit(i)
        fits = (labels == label) & (row != anchor)
        places, scores = bounds.score(i, fits & (high >= _kth_highest(low[fits], k)))
        best = _best(places, scores, ids, k)
        found.append((np.full(len(best), anchor), ids[places[best]], scores[best]))
    return pa.table(dict(zip(("anchor", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))


def negatives_in_block(rows: pa.Table, anchors: pa.Table, k: int, lowest: int, highest: int) -> pa.Table:
    """Per anchor and positive the k best rows of other labels whose score is in the positive's range."""
    anchors = anchors.sort_by("place")
    bounds = _bounds(rows, anchors)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    found = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]
    for i, (anchor, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in (
            "anchor", "anchor_label", "positive_scores")))):
        low, high = bounds.visit(i)
        other = labels != label
        for place, positive in enumerate(positives):
            start, end = positive * lowest, positive * highest
            if start > end:
                continue
            sure = other & (100 * low >= start) & (100 * high <= end)
            places, scores = bounds.score(i, other & (100 * high >= start) & (100 * low <= end) & (high >= _kth_highest(low[sure], k)))
            inside = (100 * scores >= start) & (100 * scores <= end)
            places, scores = places[inside], scores[inside]
            best = _best(places, scores, ids, k)
            found.append((np.full(len(best), anchor), np.full(len(best), place, np.int32), ids[places[best]], scores[best]))
    return pa.table(dict(zip(("anchor", "place", "negative_id", "negative_score"), map(np.concatenate, zip(*found)))))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the two scores.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector``, an array of finite whole
    numbers as doubles; rows lacking one of them take no part, and exact repeats count
    once.  Positives are the ``positives`` highest inner products with other rows of
    the anchor's label.  A negative has another label and scores from ``lowest`` to
    ``highest`` percent of the positive; the highest ``negatives`` of them are
    returned, all if fewer.  Ties go to the smaller id.  Only vectors of the anchor's
    length are compared.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
    rows = written(usable.select("vec_id", "label", "vector").distinct()
                   .select(F.monotonically_increasing_id().alias("row"), "*"), "negative-rows")
    chosen = rows.where(is_anchor)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    sets = max(1, -(-chosen.count() // SET_ANCHORS))
    key = ["dims", "block", "anchor_set"]

    def dealt(parts: int, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    def repeated(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def with_tree(group: pa.Table) -> pa.Table:
        order, parent, edge = spanning_tree(_matrix(group["vector"]))
        return group.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order)))) \
            .append_column("parent", pa.array(parent)).append_column("edge", pa.array(edge))

    named = chosen.select(F.size("vector").alias("dims"), dealt(sets, "row").alias("anchor_set"), F.col("row").alias("anchor"),
                          F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), "vector")
    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in named.schema) + ", place long, parent long, edge double"
    anchors = written(named.groupBy("dims", "anchor_set").applyInArrow(with_tree, shape), "negative-anchors")
    placed = (rows.select(F.size("vector").alias("dims"), dealt(blocks, "row").alias("block"),
                          repeated(sets).alias("anchor_set"), *rows.columns).groupBy(*key))

    def met(table: DataFrame, schema: str, scan) -> DataFrame:
        """Rows that ``scan`` finds wherever a block of vectors meets a set of anchors."""
        empty = pa.schema([(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}[c.split()[1]])
                           for c in schema.split(", ")]).empty_table()

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            return scan(left, right) if left.num_rows and right.num_rows else empty

        asked = table.select(*table.columns, repeated(blocks).alias("block")).groupBy(*key)
        return placed.cogroup(asked).applyInArrow(run, schema)

    near = met(anchors, "anchor long, positive_id long, positive_score double",
               lambda left, right: positives_in_block(left, right, positives))
    place = F.row_number().over(W.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id"))
    best = written(near.withColumn("place", place - 1).where(F.col("place") < positives), "negative-positives")
    # At most ``positives`` scores per anchor are put together.
    ranges = best.groupBy("anchor").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda x: x["positive_score"])
        .alias("positive_scores"))
    tough = met(written(anchors.join(ranges, "anchor", "left").withColumn(
        "positive_scores", F.coalesce("positive_scores", F.array().cast("array<double>"))), "negative-ranges"),
        "anchor long, place int, negative_id long, negative_score double",
        lambda left, right: negatives_in_block(left, right, negatives, lowest, highest))
    rank = F.row_number().over(W.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return (tough.withColumn("rank", rank).where(F.col("rank") <= negatives).join(best, ["anchor", "place"])
            .join(anchors.select("anchor", "anchor_id"), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"),
                    F.col("negative_score").cast("long").alias("negative_score")))
