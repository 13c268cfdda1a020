"""Mixing text sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.common import WORD, broadcast_if_bounded, written
from tessera.sources.tables import read_table

#: Source weights, dealt in order of source name and then over again.
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 20240
#: Seeds tried for each source, counting up from the one given.
TRIED_SEEDS = 32


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    The total size is shared by weight.  No target exceeds ``max_repeats`` times
    its source's size; what is over goes to the other sources by weight, until
    none is above its limit.  A source meets its limit earlier, the smaller its
    limit is per weight, so one pass in that order finds the final shares.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = sources.withColumn("level", left / weight_left).withColumn(
        "limited", F.col("level") * F.col("weight") > limit)
    # The first source below its limit sets the level of all that follow.
    level = F.max(F.when(~F.col("limited"), F.struct(-limit / F.col("weight"), "level"))).over(everything)["level"]
    return shared.select(*sources.columns, F.when(F.col("limited"), limit).otherwise(
        F.least(limit, level * F.col("weight"))).alias("target"))


def copies(rate: Column, *key: Column, seed: int | Column = SEED) -> Column:
    """floor(rate) copies, and one more with the probability of the rest, drawn from a hash of ``key``."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def word_count(text_col: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def source_rates(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                 max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``its_source``, ``source_size``, ``target``, ``rate`` (target over size) and ``seed`` per source of ``sized``.

    ``sized`` holds ``doc_id``, ``source`` and ``size``.  One draw can miss the
    target of a source with few or very long documents by far.  So each source
    gets, of ``TRIED_SEEDS`` seeds, the one whose draws come nearest to its target;
    all are summed in one pass, and ties go to the smallest.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    dealt = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                             .withColumn("weight", dealt), max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = broadcast_if_bounded(written(sources.select(
        F.col("source").alias("its_source"), "source_size", "target", rate.alias("rate")), "source-rates"))

    def miss(tried: int) -> Column:
        taken = F.sum(copies(F.col("rate"), F.col("doc_id"), F.col("size"), seed=tried) * F.col("size"))
        return F.struct(F.abs(taken - F.col("target")).alias("miss"), F.lit(tried).alias("seed"))

    nearest = F.array_min(F.array(*(miss(seed + i) for i in range(TRIED_SEEDS))))
    chosen = (sized.join(rates, F.col("source").eqNullSafe(F.col("its_source")))
              .groupBy("its_source", "source_size", "target", "rate").agg(nearest["seed"].alias("seed")))
    return broadcast_if_bounded(written(chosen, "source-draws"))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Size is the number of words.  A null source is a source of its own, ordered
    last; a null or empty text has size 0.  Repeated rows are drawn alike.  Sizes
    are summed per task before the shuffle, so a source that holds most documents
    is no burden.
    """
    sized = written(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    rates = source_rates(sized, weights, max_repeats, seed)
    return sized.join(rates, F.col("source").eqNullSafe(F.col("its_source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        copies(F.col("rate"), F.col("doc_id"), F.col("size"), seed=F.col("seed")).alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                  seed: int = SEED) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mixing_plan`` takes it, copies made in place."""
    sized = written(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    rates = source_rates(sized, weights, max_repeats, seed)
    # As one column, the document can hold any names without meeting those of the rates.
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    times = copies(F.col("rate"), F.col("doc.doc_id"), word_count("doc.text"), seed=F.col("seed"))
    return (whole.join(rates, F.col("doc.source").eqNullSafe(F.col("its_source")))
            .select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document its size, its source's size and target, and the words the mix takes of it."""
    plan = mixing_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).cast("long").alias("taken"))
