"""Summary statistics as single aggregation passes.

All aggregates here are algebraic (count, sum, min, max, sums of squares), so
Spark computes partial results before the shuffle: a hot key costs one partial
row per task, not one shuffled row per input row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import int_div

_AGGS = {"max": F.max, "min": F.min, "avg": F.avg, "sum": F.sum, "count": F.count}


def group_stats(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                stats: Sequence[str] = ("max", "min", "avg"),
                names: dict[str, str] | None = None) -> DataFrame:
    """Per group, every statistic of every measure, named ``<measure>_<stat>``.

    Nulls are ignored; a measure null throughout a group gives null statistics.
    """
    names = names or {}
    aggs = [_AGGS[s](F.col(m).cast("double") if s == "avg" else F.col(m))
            .alias(f"{names.get(m, m)}_{s}") for m in measures for s in stats]
    return df.groupBy(*keys).agg(*aggs)


def integer_group_stats(df: DataFrame, keys: Sequence[str], value: str,
                        count_name: str = "count", prefix: str = "",
                        value_type: str = "bigint") -> DataFrame:
    """Count, minimum, maximum and mean truncated toward zero of an integer
    column, per group.  The sum is exact (64-bit) and divided with ``div``."""
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.min(value).cast(value_type).alias(f"min_{prefix}"),
        F.max(value).cast(value_type).alias(f"max_{prefix}"),
        F.sum(F.col(value).cast("bigint")).alias("_sum"),
    )
    return agg.withColumn(f"mean_{prefix}", int_div("_sum", count_name).cast(value_type)).drop("_sum")


def size_stats(counts: DataFrame, count_col: str, prefix: str) -> DataFrame:
    """One row: smallest, mean (double) and largest of a column of group sizes."""
    return counts.agg(
        F.min(count_col).alias(f"min_{prefix}"),
        F.avg(F.col(count_col).cast("double")).alias(f"avg_{prefix}"),
        F.max(count_col).alias(f"max_{prefix}"),
    )


def distinct_counts(df: DataFrame, names: Mapping[str, str], count_name: str) -> DataFrame:
    """One row: the number of rows and, by ``{column: name}``, of distinct non-null values of whole-number columns.

    Values are marked in bitmaps, one of 4 KB per 32,768 neighbouring numbers, that
    tasks merge before and after the shuffle.  That suits ids given out in order; for
    numbers scattered over a wide range ``count_distinct`` exchanges less.
    """
    marks = df.select(F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(c).cast("bigint").alias("value"))
                                          for c, name in names.items()])).alias("mark")).select("mark.*")
    maps = marks.groupBy("name", F.bitmap_bucket_number("value").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("value")).alias("bits"), F.count(F.lit(1)).alias("rows"))
    first = next(iter(names.values()))
    distinct = [F.coalesce(F.sum(F.when(F.col("name") == n, F.bitmap_count("bits"))), F.lit(0)).alias(n) for n in names.values()]
    return maps.agg(F.coalesce(F.sum(F.when(F.col("name") == first, F.col("rows"))), F.lit(0)).alias(count_name), *distinct)


def describe_column(df: DataFrame, value: Column) -> DataFrame:
    """Typed count, mean, sample standard deviation, minimum and maximum of the
    non-null values (``DataFrame.describe`` returns text instead)."""
    v = value.cast("double")
    return df.select(v.alias("_v")).where(F.col("_v").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("stddev"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )


def population_moments(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: count, mean, population standard deviation, maximum and
    minimum of the non-null values (n = 0 and nulls for an all-null group)."""
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("stdev"),
        F.max(v).alias(f"max_{value}"),
        F.min(v).alias(f"min_{value}"),
    )


def labelled_extremes(df: DataFrame, keys: Sequence[str], value: str, label: str) -> DataFrame:
    """Per group: number of values, smallest and largest value each with its
    label (smallest label on ties), the exact mean, and the sum.  Null values
    are ignored."""
    v = F.col(value)
    neg = F.lit(0).cast("decimal(20,0)") - v.cast("decimal(20,0)")
    return df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(v).alias(f"min_{value}"),
        F.min_by(F.col(label), F.struct(v, F.col(label))).alias("min_label"),
        F.max(v).alias(f"max_{value}"),
        F.min_by(F.col(label), F.struct(neg, F.col(label))).alias("max_label"),
        F.avg(v.cast("double")).alias(f"mean_{value}"),
        F.sum(v).alias("total"),
    )


def centered_sums(df: DataFrame, x: str, y: str, mx: int, my: int) -> DataFrame:
    """Exact sums of squared deviations and cross products about given means.

    ``mx`` and ``my`` come from an earlier pass; they enter the plan as
    constants.  Products are computed in 128-bit decimals, so no intermediate
    overflows.
    """
    dx = (F.col(x) - F.lit(mx)).cast("decimal(38,0)")
    dy = (F.col(y) - F.lit(my)).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(dx * dx).alias("sxx"),
        F.sum(dy * dy).alias("syy"),
        F.sum(dx * dy).alias("sxy"),
    )


def pearson_from_sums(sums: DataFrame) -> DataFrame:
    """``sxy / sqrt(sxx * syy)``, null when either variance is zero."""
    sxx, syy, sxy = (F.col(c).cast("double") for c in ("sxx", "syy", "sxy"))
    return sums.withColumn(
        "correlation",
        F.when((F.col("sxx") > 0) & (F.col("syy") > 0), sxy / F.sqrt(sxx * syy)),
    )
