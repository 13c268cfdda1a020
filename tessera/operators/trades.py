"""Trades stored as cells in two layouts.

*Tall*: one row per trade, keyed ``symbol_(2^63 - 1 - time_ms)`` so the newest
trade of a symbol sorts first; family ``CF1`` holds ``price`` (whole cents) and
``vol``.  *Flat*: one row per symbol and UTC day, keyed ``symbol_yyyyMMdd``;
families ``price`` and ``vol`` have one qualifier per UTC hour (``00``..``23``)
and one version per trade, the version time being the trade time.

Both layouts first collapse trades sharing a symbol and millisecond to the one
with the greatest price, then the greatest volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import MAX_LONG, int_div, int_text, reversed_time, text_after_last, \
    text_before_last, whole_cents
from tessera.functions.times import utc_day, utc_hour
from tessera.operators import cells as C

TALL_FAMILY = "CF1"
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]


def collapse_trades(trades: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One trade per (symbol, time_ms): greatest price, then greatest volume.

    ``extra_keys`` are columns determined by (symbol, time_ms), such as a row
    key the input is already partitioned by; grouping by them too lets the
    aggregation reuse that partitioning.
    """
    best = F.max(F.struct("price", "volume")).alias("_t")
    return trades.groupBy(*extra_keys, "symbol", "time_ms").agg(best) \
        .select(*extra_keys, "symbol", "time_ms", "_t.price", "_t.volume")


def tall_row_key():
    """``symbol_(2^63 - 1 - time_ms)``."""
    return F.concat(F.col("symbol"), F.lit("_"), reversed_time("time_ms").cast("string"))


def flat_row_key():
    """``symbol_yyyyMMdd`` of the UTC day."""
    return F.concat(F.col("symbol"), F.lit("_"), F.date_format(utc_day("time_ms"), "yyyyMMdd"))


def _keyed(trades: DataFrame, key, sorted_by_key: bool) -> tuple[DataFrame, tuple[str, ...]]:
    """Trades with their row key; with ``sorted_by_key`` they are first
    range-partitioned by it, so the cells come out ready for a sorted write."""
    if not sorted_by_key:
        return trades, ()
    return trades.withColumn("_key", key).repartitionByRange("_key"), ("_key",)


def tall_key(symbol: str, time_ms: int) -> str:
    """The tall row key of one trade, e.g. ``AMZN_9223370655458412807``."""
    return f"{symbol}_{MAX_LONG - time_ms}"


def trades_to_tall(trades: DataFrame, sorted_by_key: bool = False) -> DataFrame:
    """Trades to tall-layout cells.

    With ``sorted_by_key`` the trades are range-partitioned by row key before
    anything else, and the cells come out partitioned and sorted by row key
    (one shuffle of trade rows for a sorted write).
    """
    keyed, extra = _keyed(trades, tall_row_key(), sorted_by_key)
    t = collapse_trades(keyed, extra)
    key = F.col("_key") if extra else tall_row_key()
    cells = C.to_cells(t, key, {f"{TALL_FAMILY}:price": whole_cents("price"),
                                f"{TALL_FAMILY}:vol": F.col("volume")}, F.col("time_ms")) \
        .select(*CELL_COLUMNS)
    return cells.sortWithinPartitions("row_key", "qualifier") if sorted_by_key else cells


def tall_to_trades(cells: DataFrame) -> DataFrame:
    """Tall-layout cells back to trades, one per row key.

    Symbol and time come from the key; price and volume are the latest values of
    their columns, 0 when missing.  Rows whose key holds no reversed time (such
    as stored statistics under a bare symbol) are not trades and are skipped.
    """
    cells = cells.where(F.col("family") == TALL_FAMILY)
    table = C.cells_to_table(cells, {"_price": (TALL_FAMILY, "price"), "_vol": (TALL_FAMILY, "vol")})
    rev = int_text(text_after_last("row_key", "_"))
    return table.where(F.instr("row_key", "_") > 0).where(rev.isNotNull()).select(
        text_before_last("row_key", "_").alias("symbol"),
        (F.lit(MAX_LONG).cast("bigint") - rev).alias("time_ms"),
        (F.coalesce(int_text("_price"), F.lit(0)).cast("double") / F.lit(100.0)).alias("price"),
        F.coalesce(int_text("_vol"), F.lit(0)).cast("bigint").alias("volume"),
    )


def tall_trades_between(cells: DataFrame, symbol: str, start: int, end: int) -> DataFrame:
    """Trades of ``symbol`` with ``start < time_ms <= end``, newest first.

    The bounds become a row-key range, ``[symbol_(M - end), symbol_(M - start))``
    with ``M = 2^63 - 1``, which Parquet statistics can prune; an exact check on
    the decoded trade follows.
    """
    lo, hi = tall_key(symbol, end), tall_key(symbol, start)
    rows = C.get_rows(cells, [lo]) if lo == hi else C.scan_range(cells, lo, hi)
    trades = tall_to_trades(rows)
    return trades.where((F.col("symbol") == symbol) & (F.col("time_ms") > start)
                        & (F.col("time_ms") <= end)).orderBy(F.desc("time_ms"))


def trades_to_flat(trades: DataFrame, sorted_by_key: bool = False) -> DataFrame:
    """Trades to flat-layout cells (see :func:`trades_to_tall` for
    ``sorted_by_key``)."""
    keyed, extra = _keyed(trades, flat_row_key(), sorted_by_key)
    t = collapse_trades(keyed, extra)
    key = F.col("_key") if extra else flat_row_key()
    hour = F.lpad(utc_hour("time_ms").cast("string"), 2, "0")
    entries = F.array(
        F.struct(F.lit("price").alias("family"), whole_cents("price").cast("string").alias("value")),
        F.struct(F.lit("vol").alias("family"), F.col("volume").cast("string").alias("value")),
    )
    cells = t.select(key.alias("row_key"), hour.alias("qualifier"), F.col("time_ms").alias("ts"),
                     F.explode(entries).alias("_c")) \
        .where(F.col("_c.value").isNotNull()) \
        .select("row_key", F.col("_c.family").alias("family"), "qualifier", "ts",
                F.col("_c.value").alias("value"))
    return cells.sortWithinPartitions("row_key", "family", "qualifier", "ts") if sorted_by_key else cells


def flat_to_trades(cells: DataFrame) -> DataFrame:
    """Flat-layout cells back to trades: one per price version, with the volume
    of the same row, hour and time (0 when there is none)."""
    per_version = cells.where(F.col("family").isin("price", "vol")).groupBy("row_key", "qualifier", "ts").agg(
        F.max(F.when(F.col("family") == "price", F.col("value"))).alias("_price"),
        F.max(F.when(F.col("family") == "vol", F.col("value"))).alias("_vol"),
    )
    return per_version.where(F.col("_price").isNotNull()).select(
        text_before_last("row_key", "_").alias("symbol"),
        F.col("ts").alias("time_ms"),
        (int_text("_price").cast("double") / F.lit(100.0)).alias("price"),
        F.coalesce(int_text("_vol"), F.lit(0)).cast("bigint").alias("volume"),
    )


def _day_text(ms: int) -> str:
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y%m%d")


def flat_trades_between(cells: DataFrame, symbol: str, start: int, end: int) -> DataFrame:
    """Trades of ``symbol`` on whole UTC days with day(start) <= day < day(end).

    Equal start and end days select that one day, as a scan with equal start
    and stop keys returns that row.
    """
    lo, hi = f"{symbol}_{_day_text(start)}", f"{symbol}_{_day_text(end)}"
    rows = C.get_rows(cells, [lo]) if lo == hi else C.scan_range(cells, lo, hi)
    return flat_to_trades(rows).where(F.col("symbol") == symbol)


def price_stats(prices: DataFrame, keys: list[str]) -> DataFrame:
    """Count, minimum, maximum and truncated mean of integer cents per group."""
    agg = prices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.min("cents").alias("min_cents"),
        F.max("cents").alias("max_cents"),
        F.sum("cents").alias("_sum"),
    )
    return agg.withColumn("mean_cents", int_div("_sum", "trade_count").cast("bigint")).drop("_sum")


def symbol_price_stats(cells: DataFrame) -> DataFrame:
    """Per symbol, statistics of the latest tall-layout prices, one per trade.

    Only ``CF1:price`` cells under trade keys count, so statistics stored back
    under the bare symbol never feed a rerun.
    """
    prices = cells.where((F.col("family") == TALL_FAMILY) & (F.col("qualifier") == "price"))
    latest = C.cells_to_table(prices, {"_price": (TALL_FAMILY, "price")})
    latest = latest.where(int_text(text_after_last("row_key", "_")).isNotNull() & (F.instr("row_key", "_") > 0))
    p = latest.select(text_before_last("row_key", "_").alias("symbol"),
                      int_text("_price").alias("cents")).where(F.col("cents").isNotNull())
    return price_stats(p, ["symbol"])


def daily_price_stats(cells: DataFrame) -> DataFrame:
    """Per flat row (symbol and UTC day), statistics over every price version."""
    p = cells.where(F.col("family") == "price").select(
        "row_key", int_text("value").alias("cents")).where(F.col("cents").isNotNull())
    stats = price_stats(p, ["row_key"])
    return stats.select(
        "row_key",
        text_before_last("row_key", "_").alias("symbol"),
        F.to_date(text_after_last("row_key", "_"), "yyyyMMdd").alias("day"),
        "trade_count", "min_cents", "max_cents", "mean_cents")


def stats_to_cells(stats: DataFrame, row_key: str, family: str, ts: int) -> DataFrame:
    """Statistics rows as cells ``family:count|min|max|mean`` under ``row_key``."""
    return C.to_cells(stats, F.col(row_key), {
        f"{family}:count": "trade_count", f"{family}:min": "min_cents",
        f"{family}:max": "max_cents", f"{family}:mean": "mean_cents"}, ts).select(*CELL_COLUMNS)
