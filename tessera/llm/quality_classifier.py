"""A text quality classifier learned from trusted positives and unlabelled text.

Texts are described by how often each pair of neighbouring character classes
occurs, which works alike for all languages with little cost per byte.  A linear
model is fitted by the non-negative risk of positive-unlabelled learning: the
loss of unlabelled texts as negatives, less the share of it that positives among
them cause, is never let below zero.  No document is taken as a known negative.

With the squared loss this risk depends on the texts only through the means and
products of their features.  These are summed up over all unlabelled texts where they
lie, so none is left out and the sums are as large for any corpus.  The share of
positives among the unlabelled texts is estimated too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import utf8
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: At most this many labelled positives are used; of unlabelled texts, all.
SAMPLE_ROWS = 4000
#: Weight of the squared model weights, for standardised features.
RIDGE = 0.05
#: Steps into which scores are sorted to estimate the share of positives.
SCORE_STEPS = 1000

#: Characters with a class of their own; the others share one per kind.
SINGLE = b" \n\t.,;:!?'\"()[]{}#*$%&|<>-_/=+@"
LOWER, UPPER, DIGIT, OTHER, HIGH = range(len(SINGLE), len(SINGLE) + 5)
CLASSES = len(SINGLE) + 5


def _class_table() -> np.ndarray:
    table = np.full(256, OTHER, dtype=np.int16)
    table[ord("a"):ord("z") + 1] = LOWER
    table[ord("A"):ord("Z") + 1] = UPPER
    table[ord("0"):ord("9") + 1] = DIGIT
    table[128:] = HIGH
    table[np.frombuffer(SINGLE, dtype=np.uint8)] = np.arange(len(SINGLE))
    return table


_TABLE = _class_table()


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of each pair of character classes in the whole text."""
    counts = np.zeros(CLASSES * CLASSES)
    for start in range(0, max(len(text) - 1, 0), 1 << 20):
        kinds = _TABLE[np.frombuffer(text[start:start + (1 << 20) + 1], dtype=np.uint8)]
        counts += np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=CLASSES * CLASSES)
    return np.sqrt(counts / max(len(text) - 1, 1)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -50, 50)))


@dataclass(frozen=True)
class Moments:
    """Number of texts, and the means of their features and of the products of every two."""

    rows: int
    means: np.ndarray
    products: np.ndarray

    def standardised(self, centre: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Means and products after shifting and scaling, with a last feature that is always 1."""
        shift = np.outer(centre, self.means)
        products = (self.products - shift - shift.T + np.outer(centre, centre)) / np.outer(spread, spread)
        means = np.append((self.means - centre) / spread, 1.0)
        return means, np.block([[products, means[:-1, None]], [means[None]]])


def moments_of(rows: np.ndarray) -> Moments:
    return Moments(len(rows), rows.mean(axis=0), rows.T @ rows / len(rows))


def fit(positives: Moments, unlabelled: Moments, prior: float, ridge: float = RIDGE) -> QualityModel:
    """Minimise the non-negative risk with the squared loss.

    ``prior`` is the share of positives among the unlabelled texts.  Where the part of
    the risk that estimates the loss on negatives would fall below zero, it gets the
    greatest weight below one that keeps it from doing so.
    """
    centre = unlabelled.means
    spread = np.sqrt(np.maximum(np.diag(unlabelled.products) - centre**2, 0)) + 0.01
    (mean_p, product_p), (mean_u, product_u) = (m.standardised(centre, spread) for m in (positives, unlabelled))
    penalty = np.diag(np.append(np.full(len(centre), ridge), 1e-9))

    def solved(weight: float) -> tuple[np.ndarray, float]:
        left = prior * (1 - weight) * product_p + weight * product_u + penalty
        w = np.linalg.solve(left, prior * (1 + weight) * mean_p - weight * mean_u)
        return w, (w @ product_u @ w + 2 * w @ mean_u + 1) - prior * (w @ product_p @ w + 2 * w @ mean_p + 1)

    w, negative = solved(1.0)
    if negative < 0:
        low, high = 0.0, 1.0
        for _ in range(12):
            middle = (low + high) / 2
            w, negative = solved(middle)
            low, high = (middle, high) if negative >= 0 else (low, middle)
        w, _ = solved(low)
    # The model's value goes from -1 to 1; twice it, the curve of the score has the slope of the share it stands for.
    scaled = 2 * w[:-1] / spread
    return QualityModel(scaled, float(2 * w[-1] - centre @ scaled))


def _sum_features(docs: DataFrame) -> Moments:
    """Moments of all texts of ``docs``: every task adds up its own, then each part of the sums is put together."""
    edges = list(range(0, CLASSES * CLASSES, CLASSES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, products = 0, np.zeros(CLASSES * CLASSES), np.zeros((CLASSES * CLASSES,) * 2)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = np.array([features(t) for t in utf8(batch.column(0).slice(start, 1024))])
                count, total = count + len(rows), total + rows.sum(axis=0)
                products += rows.T @ rows
        if count:
            # The products are symmetric: from each row of blocks, those from the diagonal on.
            parts = [np.append(total, count), *(products[a:a + CLASSES, a:].ravel() for a in edges)]
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(edges)), pa.int32()),
                                              pa.array([p.astype(np.float32).tobytes() for p in parts], pa.binary())], ["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(values, dtype=np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         ["part", "sums"])

    shape = "part int, sums binary"
    sums = {r["part"]: np.frombuffer(r["sums"]) for r in
            docs.select("text").mapInArrow(run, shape).repartition("part").mapInArrow(add, shape).collect()}
    if not sums:
        return Moments(0, np.zeros(CLASSES * CLASSES), np.zeros((CLASSES * CLASSES,) * 2))
    upper = np.zeros((CLASSES * CLASSES,) * 2)
    for part, a in enumerate(edges):
        upper[a:a + CLASSES, a:] = sums[part].reshape(CLASSES, -1)
        upper[a:, a:a + CLASSES] = upper[a:a + CLASSES, a:].T
    rows = sums[-1][-1]
    return Moments(int(rows), sums[-1][:-1] / rows, upper / rows)


def positive_share(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled texts, from how many of each reach a score.

    Both are counts per score, lowest first; the positives must not have trained the
    model that gave the scores.  Above any score, the unlabelled texts hold at least the
    share's part of what the positives do.  The score counts where this bound, with the
    chance error of both counts, is lowest.
    """
    reach_p, reach_u = (np.cumsum(c[::-1])[::-1] / c.sum() for c in (positives, unlabelled))
    seen = reach_p > 0
    error = sum(np.sqrt(np.log(40) / 2 / c.sum()) for c in (positives, unlabelled))
    ratio = reach_u[seen] / reach_p[seen]
    return float(ratio[np.argmin(ratio + error / reach_p[seen])])


def _score_counts(docs: DataFrame, model: QualityModel) -> np.ndarray:
    """How many texts of ``docs`` have each score, in steps."""
    step = F.least(F.floor(F.col("quality_score") * SCORE_STEPS), F.lit(SCORE_STEPS - 1)).cast("int")
    counts = np.zeros(SCORE_STEPS)
    for row in score_documents(docs.select("text"), model).groupBy(step.alias("step")).count().collect():
        counts[row["step"]] = row["count"]
    return counts


def _feature_rows(docs: DataFrame) -> np.ndarray:
    """Features of a bounded table of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(t).tobytes() for t in utf8(batch.column(0))],
                                                       pa.binary())], ["row"])

    rows = docs.select("text").mapInArrow(run, "row binary").collect()
    return np.array([np.frombuffer(r["row"], dtype=np.float32) for r in rows], dtype=np.float64).reshape(
        -1, CLASSES * CLASSES)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on up to ``sample_rows`` positives of ``labels`` and all texts of ``docs``.

    ``labels`` holds ``doc_id`` and ``quality`` of the rows that may be learned
    from; only those of quality 1 are used.  They are the rows of smallest hashed id,
    so reruns agree.  Without positives or texts the model rejects nothing.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND quality = 1").select("doc_id").distinct()
    trusted = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # The ids are bounded by sample_rows, so they are sent to the scan of the texts.
    positives = _feature_rows(docs.join(F.broadcast(trusted), "doc_id", "left_semi"))
    unlabelled = _sum_features(docs)
    if not len(positives) or not unlabelled.rows:
        return QualityModel(np.zeros(CLASSES * CLASSES), 50.0)
    # Half of the positives train a first model, the others are scored by it.
    first, others = positives[::2], positives[1::2] if len(positives) > 1 else positives
    model = fit(moments_of(first), unlabelled, 0.5)
    steps = np.minimum(model.score(others) * SCORE_STEPS, SCORE_STEPS - 1).astype(int)
    share = positive_share(np.bincount(steps, minlength=SCORE_STEPS), _score_counts(docs, model))
    return fit(moments_of(positives), unlabelled, min(max(share, 0.02), 0.98))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``quality_score`` (0 to 1) of the whole text; null is empty."""
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("text", "quality_score")]
    source = docs.select(*others, "text")
    schema = source.drop("text").schema.add("quality_score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                rows = np.array([features(t) for t in utf8(part.column(part.num_columns - 1))])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(model.score(rows))], names=schema.names)

    return source.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for evaluation: a third of ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train_on_tables(spark: SparkSession, tables_dir: str, docs: DataFrame) -> QualityModel:
    """Train on ``docs`` with the stored labels that aren't held out."""
    labels = read_table(spark, tables_dir, "labels")
    return train(docs.where(~held_out()), labels.where(~held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every stored document."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = score_documents(docs, train_on_tables(spark, tables_dir, docs))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores at least one half, with their columns as they were."""
    ship_package(docs.sparkSession)
    schema, place = docs.schema, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                rows = np.array([features(t) for t in utf8(part.column(place))])
                yield part.filter(pa.array(model.score(rows) >= 0.5))

    return docs.mapInArrow(run, schema)
