"""Relational building blocks: checked broadcasts, top-k, ranked counts, joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

# Default bounds for a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 << 20
# A key is hot when it holds at least this share of the large side, and so many rows.
HOT_KEY_SHARE = 0.001
HOT_KEY_MIN_ROWS = 1_000_000
# Number of ways a hot key's rows are split.
SALTS = 32
# Rows that one task aggregates or sorts at a time.
TASK_ROWS = 500_000
# Up to so many tasks, Spark by default deals rows out without sorting them, and so without spilling them.
UNSORTED_TASKS = 200
# Slots per column by which values are counted before the frequent ones are told apart.
VALUE_SLOTS = 1 << 16


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` is within both bounds; reads at most ``max_rows + 1`` rows to find out.

    A row's bytes are those of its JSON text, which is seldom shorter than the row.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    row = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), size.alias("bytes")).first()
    return row["rows"] <= max_rows and (row["bytes"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its rows and bytes.

    Above a bound the DataFrame is returned unchanged and the join falls back
    to a shuffle join (which adaptive execution may still turn into a broadcast
    once it has measured the real size).
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                how: str = "left", max_rows: int = BROADCAST_MAX_ROWS,
                hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Enrich ``df`` from a lookup table (names for ids, titles for movies).

    The lookup is broadcast when its size is checked to be small;
    otherwise the join is shuffled with hot keys of ``df`` salted, so no single
    key's rows end up in one task.
    """
    if is_small(lookup, max_rows):
        return df.join(F.broadcast(lookup), on, how)
    return salted_join(df, lookup, on, how, min_rows=hot_min_rows)


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Keys holding at least ``min_rows`` rows and ``HOT_KEY_SHARE`` of all rows.

    One aggregation over the key columns only (partially combined per task).  The
    share bounds the result to a thousand keys, safe to broadcast, without leaving
    any such key out.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    large = counts.where(F.col("_n") >= min_rows)
    total = df.count() if large.limit(1).count() else 0
    return large.where(F.col("_n") >= HOT_KEY_SHARE * total).select(*keys)


def salted_join(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
                salts: int = SALTS, min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Equi-join that splits hot keys of ``big`` over ``salts`` tasks.

    Rows of ``big`` with a hot key get a salt from a hash of their own values
    (deterministic, so a retried task salts identically); rows of ``small``
    with a hot key are repeated once per salt.  Other keys use salt 0.  Each
    row of ``big`` meets exactly one copy of every matching row of ``small``,
    so the result equals the plain join.  Null keys match nothing and are always
    spread.  Supports inner and left joins with ``big`` on the left.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError(f"salted_join supports inner and left joins, not {how}")
    keys = [on] if isinstance(on, str) else list(on)
    hot = F.broadcast(hot_keys(big, keys, min_rows).withColumn("_hot", F.lit(True)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    unmatched = F.lit(False)
    for key in keys:
        unmatched = unmatched | F.col(key).isNull()
    big_salted = big.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot") | unmatched, salt).otherwise(F.lit(0))).drop("_hot")
    return big_salted.join(_repeated(small.join(hot, keys, "left"), F.col("_hot"), salts).drop("_hot"),
                           [*keys, "_salt"], how).drop("_salt")


def _repeated(small: DataFrame, where: Column, salts: int) -> DataFrame:
    copies = F.when(where, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return small.withColumn("_salt", F.explode(copies))


def stream_lookup_join(stream: DataFrame, lookup: DataFrame, on: str, salts: int = 8,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner join of a stream with a stored table, which is broadcast if it is small.

    A stream's hot keys can't be counted beforehand.  So for a larger table every key
    is split over ``salts`` tasks, and the table's rows are repeated as often.
    """
    if is_small(lookup, max_rows):
        return stream.join(F.broadcast(lookup), on)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in stream.columns]), F.lit(salts)).cast("int")
    return stream.withColumn("_salt", salt).join(_repeated(lookup, F.lit(True), salts), [on, "_salt"]).drop("_salt")


def repartition_by_key(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Hash-partition rows by key into ``n`` partitions; content is unchanged."""
    return df.repartition(n, *keys)


def bounded_tasks(df: DataFrame, keys: Sequence[str], rows: int = TASK_ROWS, most: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` over so many tasks that each gets about ``rows`` rows.

    An aggregation by these keys, and any more, then needs no further shuffle, and a
    task's memory doesn't grow with ``df``.  It suits keys that seldom repeat, where
    combining rows before a shuffle would save nothing.  With ``most``, there are no more
    tasks than that, and beyond it they grow.
    """
    tasks = max(1, -(-df.count() // rows))
    return df.repartition(min(tasks, most or tasks), *keys)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a bounded top-k, planned as
    ``TakeOrderedAndProject``: each task keeps only its own best ``k``)."""
    return df.orderBy(*order).limit(k)


def ranked_value_counts(df: DataFrame, limits: Mapping[str, int],
                        count_name: str = "count", slots: int = VALUE_SLOTS) -> DataFrame:
    """Most frequent values of several columns.

    Returns ``(dimension, rank, value, count)``: per column, values ranked by
    count descending, ties by value ascending with null first, ranks
    ``1..limits[column]``.

    Rows are first counted by slots, hashes of their values, so tasks exchange a
    bounded number of counts however many values there are.  No value occurs more
    often than its slot.  So values are counted one by one only where a ranked one
    can be: in the fullest slots, and then in every other slot with as many rows as
    the last ranked value of those.
    """
    shared_dir(df.sparkSession)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in limits
    ])).alias("kv")).select("kv.dimension", "kv.value", F.pmod(F.xxhash64("kv.value"), F.lit(slots)).alias("slot"))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("dimension")]

    def ranked(rows: DataFrame, *order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("dimension").orderBy(*order))
        return rows.withColumn("rank", place).where(F.col("rank") <= max(limits.values())).where(F.col("rank") <= limit)

    def counted(chosen: DataFrame) -> DataFrame:
        rows = stacked.join(F.broadcast(chosen.select("dimension", "slot")), ["dimension", "slot"], "left_semi")
        counts = rows.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias(count_name))
        return ranked(counts, F.desc(count_name), F.asc_nulls_first("value"))

    totals = stacked.groupBy("dimension", "slot").agg(F.count(F.lit(1)).alias("total")).checkpoint()
    fullest = ranked(totals, F.desc("total"), "slot")
    first = counted(fullest).checkpoint()
    floor = first.where(F.col("rank") == limit).select("dimension", F.col(count_name).alias("floor"))
    others = totals.join(fullest, ["dimension", "slot"], "left_anti").join(F.broadcast(floor), "dimension").where("total >= floor")
    best = first.unionByName(counted(others)).drop("rank")
    return ranked(best, F.desc(count_name), F.asc_nulls_first("value")).select("dimension", F.col("rank").cast("int"), "value", count_name)
