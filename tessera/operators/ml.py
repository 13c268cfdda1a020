"""Model building blocks on Spark ML.

Randomness comes from hashing each row's own values with a seed, so splits and
samples are the same on every run and partitioning (identical rows always fall
on the same side), and no row count or driver-side state is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path

# Resolution of the hash-derived uniform numbers.
_BUCKETS = 1_000_000


def row_uniform(cols: Sequence[Column | str], seed: int) -> Column:
    """A number in [0, 1) derived from the row's values and ``seed``.

    The chained column hash is hashed once more before taking the remainder, so
    every output bit depends on every input column.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(F.xxhash64(h), F.lit(_BUCKETS)).cast("double") / F.lit(float(_BUCKETS))


def hash_split(df: DataFrame, test_fraction: float, seed: int, name: str = "split",
               cols: Sequence[str] | None = None) -> DataFrame:
    """Tag each row ``train`` or ``test`` with test probability ``test_fraction``."""
    u = row_uniform(cols or df.columns, seed)
    return df.withColumn(name, F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def downsample_class(df: DataFrame, label: str, fractions: dict, seed: int,
                     cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each row of class ``c`` with probability ``fractions[c]`` (1 when
    the class is not listed), decided per row from its values."""
    u = row_uniform(cols or df.columns, seed)
    keep = F.lit(True)
    for value, fraction in fractions.items():
        keep = F.when(F.col(label) == value, u < fraction).otherwise(keep)
    return df.where(keep)


def index_categories(df: DataFrame, cols: Sequence[str], suffix: str = "_index"):
    """Dense 0-based indexes of the distinct codes of each column, in ascending
    text order.  Returns ``(indexed DataFrame, {column: number of codes})``.

    The fitted indexer holds only the distinct codes (small by nature); rows
    are indexed on the executors.
    """
    from pyspark.ml.feature import StringIndexer

    indexer = StringIndexer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                            stringOrderType="alphabetAsc", handleInvalid="error")
    model = indexer.fit(df)
    sizes = {c: len(labels) for c, labels in zip(cols, model.labelsArray)}
    return model.transform(df), sizes


def nominal(col: Column, name: str, num_values: int) -> Column:
    """Mark a numeric column as categorical with ``num_values`` levels, so tree
    learners split it by category rather than by threshold."""
    meta = {"ml_attr": {"type": "nominal", "name": name, "num_vals": int(num_values)}}
    return col.alias(name, metadata=meta)


def numeric(col: Column, name: str) -> Column:
    """Mark a column as an ordered numeric feature, replacing any categorical
    metadata it carries (such as an index column's levels)."""
    return col.alias(name, metadata={"ml_attr": {"type": "numeric", "name": name}})


def assemble(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Assemble numeric columns (keeping their metadata) into one vector."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


class PrunableTree:
    """A fitted decision tree with the order in which cost-complexity pruning cuts its nodes.

    A node is cut to a leaf once the rows that its subtree classifies better, as a
    share of all training rows and per leaf saved, are no more than the pruning
    strength.  A tree of depth d has fewer than 2^(d+1) nodes, all read at once.
    """

    def __init__(self, spark: SparkSession, model):
        self.spark, self.model, self.saved = spark, model, fresh_path(spark, "tree")
        model.write().save(self.saved)
        self.nodes = spark.read.parquet(f"{self.saved}/data").orderBy("id").collect()
        self.strengths = self._strengths()

    def _strengths(self) -> list[float]:
        """Per node the least strength that cuts it; nodes come before those below them."""
        nodes = self.nodes
        rows = sum(nodes[0]["impurityStats"])
        errors = [(sum(n["impurityStats"]) - max(n["impurityStats"])) / rows for n in nodes]
        found = [0.0 if n["leftChild"] < 0 else None for n in nodes]
        strength = 0.0
        while found[0] is None:
            leaves, below, size, gains = [1] * len(nodes), list(errors), [1] * len(nodes), {}
            for i in reversed(range(len(nodes))):
                left, right = nodes[i]["leftChild"], nodes[i]["rightChild"]
                if left >= 0:
                    size[i] = 1 + size[left] + size[right]
                if found[i] is None:
                    leaves[i], below[i] = leaves[left] + leaves[right], below[left] + below[right]
                    gains[i] = (errors[i] - below[i]) / (leaves[i] - 1)
            strength = max(strength, min(gains.values()))
            for i, gain in gains.items():
                if gain <= strength:
                    found[i:i + size[i]] = [strength if f is None else f for f in found[i:i + size[i]]]
        return found

    def decisions(self, strength: float) -> list[float]:
        """What the tree pruned at ``strength`` predicts for each leaf of the whole tree."""
        decided, waiting = [], [(0, None)]
        while waiting:
            i, cut = waiting.pop()
            node = self.nodes[i]
            if cut is None and self.strengths[i] <= strength:
                cut = node["prediction"]
            if node["leftChild"] < 0:
                decided.append(cut)
            else:
                waiting += [(node["rightChild"], cut), (node["leftChild"], cut)]
        return decided

    def errors(self, rows: DataFrame, strengths: Sequence[float]) -> list[int]:
        """Wrong predictions on ``rows`` of the trees pruned at each strength, from one count per leaf."""
        counts = self.model.copy({self.model.leafCol: "leaf"}).transform(rows).groupBy("leaf", "label").count().collect()
        return [sum(r["count"] for r in counts if decided[int(r["leaf"])] != r["label"])
                for decided in map(self.decisions, strengths)]

    def pruned(self, strength: float):
        """The pruned tree as a model of its own."""
        spark, kept, places = self.spark, [], {}
        waiting = [0]
        while waiting:
            i = waiting.pop()
            places[i] = len(kept)
            node = self.nodes[i].asDict()
            if node["leftChild"] >= 0 and self.strengths[i] > strength:
                waiting += [node["rightChild"], node["leftChild"]]
            else:
                node |= {"leftChild": -1, "rightChild": -1, "gain": -1.0, "split": (-1, [], -1)}
            kept.append(node)
        rows = [n | {"id": i, "leftChild": places.get(n["leftChild"], -1), "rightChild": places.get(n["rightChild"], -1)}
                for i, n in enumerate(kept)]
        target, schema = fresh_path(spark, "pruned-tree"), spark.read.parquet(f"{self.saved}/data").schema
        spark.createDataFrame([tuple(r[name] for name in schema.names) for r in rows], schema).write.parquet(f"{target}/data")
        spark.read.text(f"{self.saved}/metadata").coalesce(1).write.text(f"{target}/metadata")
        return type(self.model).load(target)


def fit_pruned(rows: DataFrame, fit, seed: int, folds: int = 5, cols: Sequence[str] = ("label", "features")):
    """A decision tree from ``fit``, pruned at the strength that serves trees over parts of ``rows`` best.

    Each of ``folds`` trees is fitted without a part of ``rows`` and judged on it.  The
    strengths tried lie between those at which the tree over all rows loses nodes; of
    equally good ones the greatest counts.
    """
    spark = rows.sparkSession
    whole = PrunableTree(spark, fit(rows))
    own = sorted(set(whole.strengths))
    tried = [0.0, *((a * b) ** 0.5 for a, b in zip(own[1:], own[2:])), own[-1]]
    dealt = rows.withColumn("fold", F.floor(row_uniform(cols, seed) * folds))
    wrong = [0] * len(tried)
    for fold in range(folds):
        rest = dealt.where(F.col("fold") != fold)
        if rest.limit(1).count():
            errors = PrunableTree(spark, fit(rest)).errors(dealt.where(F.col("fold") == fold), tried)
            wrong = [a + b for a, b in zip(wrong, errors)]
    return whole.pruned(max(s for s, w in zip(tried, wrong) if w == min(wrong)))


def classification_errors(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """One row: test rows, wrong, false positives and false negatives, each
    also divided by all test rows."""
    lab, pred = F.col(label), F.col(prediction)
    counts = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(lab != pred).alias("wrong"),
        F.count_if((lab == 0.0) & (pred == 1.0)).alias("false_positives"),
        F.count_if((lab == 1.0) & (pred == 0.0)).alias("false_negatives"),
    )
    def rate(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double"), F.col("test_rows").cast("double"))

    return counts.select("*", rate("wrong").alias("wrong_rate"), rate("false_positives").alias("fp_rate"),
                         rate("false_negatives").alias("fn_rate"))
