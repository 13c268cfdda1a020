"""Trade time-series jobs over the tall and flat cell layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import int_text
from tessera.functions.times import utc_text, utc_text_to_ms
from tessera.operators import cells as C
from tessera.operators import trades as T
from tessera.session import fresh_path
from tessera.sources.sinks import write_parquet
from tessera.sources.tables import read_table

RANGE_SYMBOL = "QVTX"
RANGE_START_MS = 1709647200000
RANGE_END_MS = 1709733600000
KEY_PREFIX = "QVTX"
KEY_SUBSTRING = "qvtx_92233703271"
MIN_VOLUME = 8000
TIME_TEXT_FORMAT = "MM/dd/yyyy HH:mm:ss"
# Version time stamped on statistics cells written back to a layout.
STATS_TS = 0


def trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trades")


def write_sorted_cells(cells: DataFrame, path: str) -> str:
    """Write cells that are range-partitioned and sorted by row key, so each
    file holds a key interval and row-key range scans can skip files and row
    groups."""
    cells.write.parquet(path)
    return path


def sorted_tall_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tall layout, partitioned and sorted by row key for writing."""
    return T.trades_to_tall(trades(spark, tables_dir), sorted_by_key=True)


def sorted_flat_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat layout, partitioned and sorted by row key for writing."""
    return T.trades_to_flat(trades(spark, tables_dir), sorted_by_key=True)


def tall_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tall layout built from the trades table (not written)."""
    return T.trades_to_tall(trades(spark, tables_dir))


def flat_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat layout built from the trades table (not written)."""
    return T.trades_to_flat(trades(spark, tables_dir))


def trades_to_tall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store trades in the tall layout, written sorted by row key."""
    path = write_sorted_cells(sorted_tall_cells(spark, tables_dir), fresh_path(spark, "trades-tall"))
    return spark.read.parquet(path)


# Whole cents: the float price widened to double, times 100, rounded half away
# from zero (DuckDB's round on doubles also rounds half away from zero).
_COLLAPSED_CTE = """collapsed AS (
  SELECT symbol, time_ms, arg_max(price, (price, volume)) AS price,
         arg_max(volume, (price, volume)) AS volume
  FROM trades GROUP BY symbol, time_ms)"""

_TALL_BODY = """
SELECT symbol || '_' || CAST(9223372036854775807 - time_ms AS VARCHAR) AS row_key, 'CF1' AS family,
       'price' AS qualifier, time_ms AS ts,
       CAST(CAST(round(CAST(price AS DOUBLE) * 100.0) AS BIGINT) AS VARCHAR) AS value FROM collapsed
UNION ALL
SELECT symbol || '_' || CAST(9223372036854775807 - time_ms AS VARCHAR), 'CF1', 'vol', time_ms,
       CAST(volume AS VARCHAR) FROM collapsed"""

TRADES_TO_TALL_SQL = f"WITH {_COLLAPSED_CTE} {_TALL_BODY}"


def tall_to_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the tall layout back into trades."""
    return T.tall_to_trades(tall_cells(spark, tables_dir))


TALL_TO_TRADES_SQL = f"""WITH {_COLLAPSED_CTE}
SELECT symbol, time_ms, round(CAST(price AS DOUBLE) * 100.0) / 100.0 AS price, volume FROM collapsed"""


def trades_to_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store trades in the flat layout, written sorted by row key."""
    path = write_sorted_cells(sorted_flat_cells(spark, tables_dir), fresh_path(spark, "trades-flat"))
    return spark.read.parquet(path)


_FLAT_BODY = """
SELECT row_key, 'price' AS family, qualifier, time_ms AS ts,
       CAST(CAST(round(CAST(price AS DOUBLE) * 100.0) AS BIGINT) AS VARCHAR) AS value FROM keyed
UNION ALL SELECT row_key, 'vol', qualifier, time_ms, CAST(volume AS VARCHAR) FROM keyed"""
_KEYED_CTE = """keyed AS (
  SELECT *, symbol || '_' || strftime(make_timestamp(time_ms * 1000), '%Y%m%d') AS row_key,
         lpad(CAST(hour(make_timestamp(time_ms * 1000)) AS VARCHAR), 2, '0') AS qualifier FROM collapsed)"""

TRADES_TO_FLAT_SQL = f"WITH {_COLLAPSED_CTE}, {_KEYED_CTE} {_FLAT_BODY}"


def flat_to_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the flat layout back into trades."""
    return T.flat_to_trades(flat_cells(spark, tables_dir))


def _trades_in_range(spark: SparkSession, tables_dir: str, lo_ms: int, hi_ms: int) -> DataFrame:
    """Trades of the range symbol with lo_ms <= time_ms < hi_ms: the only trades
    whose cells a key-range read of the layout can reach.  The predicates reach
    the Parquet scan, so row groups outside the range are skipped."""
    return trades(spark, tables_dir).where(
        (F.col("symbol") == RANGE_SYMBOL) & (F.col("time_ms") >= lo_ms) & (F.col("time_ms") < hi_ms))


def tall_trades_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """QVTX trades with start < time_ms <= end from the tall layout, newest first.

    Only the part of the layout the key range can touch is built."""
    part = _trades_in_range(spark, tables_dir, RANGE_START_MS + 1, RANGE_END_MS + 1)
    return T.tall_trades_between(T.trades_to_tall(part), RANGE_SYMBOL, RANGE_START_MS, RANGE_END_MS)


TALL_TRADES_BETWEEN_SQL = f"""WITH {_COLLAPSED_CTE}
SELECT symbol, time_ms, round(CAST(price AS DOUBLE) * 100.0) / 100.0 AS price, volume FROM collapsed
WHERE symbol = 'QVTX' AND time_ms > 1709647200000 AND time_ms <= 1709733600000 ORDER BY time_ms DESC"""


def flat_trades_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """QVTX trades on whole UTC days day(start) <= day < day(end), flat layout.

    Only the days the key range can touch are built."""
    day = 86_400_000
    lo = RANGE_START_MS // day * day
    hi = max(RANGE_END_MS // day * day, lo + day)
    part = _trades_in_range(spark, tables_dir, lo, hi)
    return T.flat_trades_between(T.trades_to_flat(part), RANGE_SYMBOL, RANGE_START_MS, RANGE_END_MS)


FLAT_TRADES_BETWEEN_SQL = f"""WITH {_COLLAPSED_CTE}
SELECT symbol, time_ms, round(CAST(price AS DOUBLE) * 100.0) / 100.0 AS price, volume FROM collapsed
WHERE symbol = 'QVTX' AND CAST(make_timestamp(time_ms * 1000) AS DATE) >= DATE '2024-03-05'
  AND CAST(make_timestamp(time_ms * 1000) AS DATE) < DATE '2024-03-06'"""


def tall_cells_with_prefix(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    """Tall cells by the start of their key, which begins with the symbol: the test on it reaches the scan."""
    reached = trades(spark, tables_dir).where(F.col("symbol").startswith(prefix.split("_")[0]))
    return T.trades_to_tall(reached).where(F.col("row_key").startswith(prefix))


def tall_trades_key_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of tall rows whose key starts with the prefix."""
    return tall_cells_with_prefix(spark, tables_dir, KEY_PREFIX)


def tall_trades_key_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of tall rows whose key contains the text, ignoring case."""
    return tall_cells(spark, tables_dir).where(
        F.lower(F.col("row_key")).contains(KEY_SUBSTRING.lower()))


def tall_trades_min_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole tall rows whose latest volume is at least 8000; rows without a
    volume cell pass.  A tall row is one trade, so its columns have one version."""
    return C.filter_rows_by_column(tall_cells(spark, tables_dir), T.TALL_FAMILY, "vol",
                                   lambda v: int_text(v) >= MIN_VOLUME, few_versions=True).select(*T.CELL_COLUMNS)


def tall_volume_cells_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the volume cells above 8000 (partial rows)."""
    return tall_cells(spark, tables_dir).where(
        (F.col("qualifier") == "vol") & (int_text("value") > MIN_VOLUME))


def flat_evening_volume_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume cells of hours 18 to 23 UTC: family and qualifier tests on the same
    cell."""
    return flat_cells(spark, tables_dir).where(
        (F.col("family") == "vol") & (F.col("qualifier") >= "18"))


def symbol_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol price statistics over the tall layout, written back as cells
    in family CF1 under the bare symbol; a rerun over the updated table gives
    the same statistics."""
    path = write_sorted_cells(sorted_tall_cells(spark, tables_dir), fresh_path(spark, "trades-tall"))
    stats_path = write_parquet(T.symbol_price_stats(spark.read.parquet(path)), fresh_path(spark, "symbol-stats"))
    stats = spark.read.parquet(stats_path)
    T.stats_to_cells(stats, "symbol", T.TALL_FAMILY, STATS_TS).write.mode("append").parquet(path)
    return stats


def daily_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day price statistics over every flat-layout price
    version, written back in family stats of the same row."""
    path = write_sorted_cells(sorted_flat_cells(spark, tables_dir), fresh_path(spark, "trades-flat"))
    stats_path = write_parquet(T.daily_price_stats(spark.read.parquet(path)), fresh_path(spark, "daily-stats"))
    stats = spark.read.parquet(stats_path)
    T.stats_to_cells(stats, "row_key", "stats", STATS_TS).write.mode("append").parquet(path)
    return stats.drop("row_key")


def trade_times_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade times as UTC ``MM/dd/yyyy HH:mm:ss`` text and back to milliseconds."""
    t = trades(spark, tables_dir).select(
        "symbol", "time_ms", utc_text("time_ms", TIME_TEXT_FORMAT).alias("time_text"))
    return t.withColumn("back_ms", utc_text_to_ms("time_text", TIME_TEXT_FORMAT))


TRADE_TIMES_AS_TEXT_SQL = """
SELECT symbol, time_ms, strftime(make_timestamp(time_ms * 1000), '%m/%d/%Y %H:%M:%S') AS time_text,
       (time_ms // 1000) * 1000 AS back_ms FROM trades"""


# SQL building blocks: both layouts as cell relations.
_TALL_CTE = f"{_COLLAPSED_CTE}, tall AS ({_TALL_BODY})"
_FLAT_CTE = f"{_COLLAPSED_CTE}, {_KEYED_CTE}, flat AS ({_FLAT_BODY})"

TALL_TRADES_KEY_PREFIX_SQL = f"WITH {_TALL_CTE} SELECT * FROM tall WHERE starts_with(row_key, 'QVTX')"

TALL_TRADES_KEY_SUBSTRING_SQL = f"""WITH {_TALL_CTE}
SELECT * FROM tall WHERE contains(lower(row_key), 'qvtx_92233703271')"""

TALL_TRADES_MIN_VOLUME_SQL = f"""WITH {_TALL_CTE}
SELECT * FROM tall WHERE row_key NOT IN (
  SELECT row_key FROM tall WHERE qualifier = 'vol' AND NOT coalesce(TRY_CAST(value AS BIGINT) >= 8000, false))"""

TALL_VOLUME_CELLS_ABOVE_SQL = f"""WITH {_TALL_CTE}
SELECT * FROM tall WHERE qualifier = 'vol' AND TRY_CAST(value AS BIGINT) > 8000"""

FLAT_EVENING_VOLUME_CELLS_SQL = f"""WITH {_FLAT_CTE}
SELECT * FROM flat WHERE family = 'vol' AND qualifier >= '18'"""

FLAT_TO_TRADES_SQL = TALL_TO_TRADES_SQL

SYMBOL_PRICE_STATS_SQL = f"""WITH {_TALL_CTE},
p AS (SELECT split_part(row_key, '_', 1) AS symbol, CAST(value AS BIGINT) AS cents FROM tall
      WHERE qualifier = 'price')
SELECT symbol, count(*) AS trade_count, min(cents) AS min_cents, max(cents) AS max_cents,
       CAST(sum(cents) // count(*) AS BIGINT) AS mean_cents FROM p GROUP BY symbol"""

DAILY_PRICE_STATS_SQL = f"""WITH {_FLAT_CTE},
p AS (SELECT row_key, CAST(value AS BIGINT) AS cents FROM flat WHERE family = 'price')
SELECT split_part(row_key, '_', 1) AS symbol, CAST(strptime(split_part(row_key, '_', 2), '%Y%m%d') AS DATE) AS day,
       count(*) AS trade_count, min(cents) AS min_cents, max(cents) AS max_cents,
       CAST(sum(cents) // count(*) AS BIGINT) AS mean_cents FROM p GROUP BY row_key"""


TALL_VIEW = "trades_tall_table"


def register_tall_view(spark: SparkSession, cells: DataFrame, name: str = TALL_VIEW) -> str:
    """A typed view over tall-layout cells: row key, price in cents and volume."""
    table = C.cells_to_table(cells, {"price": (T.TALL_FAMILY, "price"), "vol": (T.TALL_FAMILY, "vol")})
    table.select("row_key", int_text("price").alias("price"), int_text("vol").alias("vol")) \
        .createOrReplaceTempView(name)
    return name


def tall_symbol_mean_price(spark: SparkSession, tables_dir: str, prefix: str = KEY_PREFIX) -> DataFrame:
    """Number of tall rows and their mean price in cents for row keys starting
    with a symbol prefix, in SQL with a ``LIKE`` prefix over the typed view."""
    view = register_tall_view(spark, tall_cells_with_prefix(spark, tables_dir, prefix))
    return spark.sql(f"""
        SELECT '{prefix}' AS prefix, count(price) AS trades, avg(price) AS mean_price_cents
        FROM {view} WHERE row_key LIKE '{prefix}%'""")


TALL_SYMBOL_MEAN_PRICE_SQL = f"""WITH {_COLLAPSED_CTE}
SELECT 'QVTX' AS prefix, count(*) AS trades,
       avg(CAST(round(CAST(price AS DOUBLE) * 100.0) AS BIGINT)) AS mean_price_cents
FROM collapsed WHERE starts_with(symbol || '_', 'QVTX')"""


HOUR_MS = 3_600_000


def hourly_moves(trades_df: DataFrame) -> DataFrame:
    """``symbol``, ``hour`` (since 1970, UTC) and ``move``, the price relative to the hour before, less 1.

    The price of an hour is that of its latest trade, the lowest of several.  Hours
    after one without trades, or with a price of 0, have no move.
    """
    last = F.max_by(F.col("price").cast("double"), F.struct("time_ms", -F.col("price").cast("double")))
    prices = trades_df.groupBy("symbol", F.floor(F.col("time_ms") / F.lit(HOUR_MS)).alias("hour")).agg(last.alias("price"))
    before = prices.select("symbol", (F.col("hour") + 1).alias("hour"), F.col("price").alias("before"))
    return prices.join(before, ["symbol", "hour"]).where("before != 0").select(
        "symbol", "hour", (F.col("price") / F.col("before") - 1).alias("move"))


def symbol_co_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the hourly price moves of every two symbols that have moves in the same hour.

    Trades are first reduced to one price per symbol and hour.
    """
    moves = hourly_moves(read_table(spark, tables_dir, "trades"))
    a = moves.select(F.col("symbol").alias("symbol_a"), "hour", F.col("move").alias("x"))
    b = moves.select(F.col("symbol").alias("symbol_b"), "hour", F.col("move").alias("y"))
    vary = (F.min("x") != F.max("x")) & (F.min("y") != F.max("y"))
    return a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("hours"), F.when(vary, F.corr("x", "y")).alias("correlation"))


SYMBOL_CO_MOVEMENT_SQL = """
WITH p AS (SELECT symbol, time_ms // 3600000 AS hour, price::DOUBLE AS price,
                  row_number() OVER (PARTITION BY symbol, time_ms // 3600000 ORDER BY time_ms DESC, price) AS n FROM trades),
m AS (SELECT a.symbol, a.hour, a.price / b.price - 1 AS move FROM p a JOIN p b
      ON a.symbol = b.symbol AND a.hour = b.hour + 1 AND a.n = 1 AND b.n = 1 AND b.price <> 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.move) <> max(a.move) AND min(b.move) <> max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM m a JOIN m b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY 1, 2"""
