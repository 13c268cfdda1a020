"""Jobs over the versioned shop store (carts, inventory, customers).

Reads ``store_cells`` (one row per stored cell version) and ``store_mutations``
(later puts, deletes, increments and check-and-puts).  Filters on row key,
family or qualifier commute with picking the latest version, so they are
applied first and reach the Parquet scan; filters on values run after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import int_text
from tessera.operators import cells as C
from tessera.session import fresh_path
from tessera.sources.sinks import write_key_ranges, write_parquet
from tessera.sources.tables import read_table

LATEST_COLUMNS = ["tbl", "row_key", "family", "qualifier", "ts", "value"]
VERSION_COLUMNS = ["tbl", "row_key", "family", "qualifier", "ts", "seq", "value"]

# Version limits per family for the store's retention; other families keep 1.
FAMILY_VERSION_LIMITS = {"items": 3, "stock": 3, "order": 5}

ROW_KEYS_TO_GET = ("ridgeway.alma", "gel pens", "no.such.key")
CART_KEY_RANGE = ("k", "n")
CART_SPLIT_KEYS = ("i", "p")


def store_cells(spark: SparkSession, tables_dir: str, tbl: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "store_cells").select(*VERSION_COLUMNS)
    return df.where(F.col("tbl") == tbl) if tbl else df


def mutations(spark: SparkSession, tables_dir: str, op: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_mutations").where(F.col("op") == op)


def _latest(cells: DataFrame) -> DataFrame:
    return C.latest_cells(cells).select(*LATEST_COLUMNS)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a new version of a table below the shared folder and read it back.

    Gets of single rows skip the row groups that can't hold them."""
    return spark.read.parquet(write_parquet(df, fresh_path(spark, name), lookup_by=["row_key"]))


# SQL building block: the latest cell of every column.
_LATEST_CTE = """latest AS (
  SELECT tbl, row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY tbl, row_key, family, qualifier
                                 ORDER BY ts DESC, seq DESC) AS rn FROM store_cells)
  WHERE rn = 1)"""
_VERSIONS_CTE = """versions AS (
  SELECT tbl, row_key, family, qualifier, ts, seq, value,
         row_number() OVER (PARTITION BY tbl, row_key, family, qualifier ORDER BY ts DESC) AS version
  FROM (SELECT *, row_number() OVER (PARTITION BY tbl, row_key, family, qualifier, ts
                                     ORDER BY seq DESC) AS pick FROM store_cells)
  WHERE pick = 1)"""


def latest_store_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every column in the store."""
    return _latest(store_cells(spark, tables_dir))


LATEST_CELLS_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"


def cell_versions_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three newest versions of every column, numbered from newest."""
    return C.cell_versions(store_cells(spark, tables_dir), 3).select(
        "tbl", "row_key", "family", "qualifier", "ts", "value", "version")


CELL_VERSIONS_TOP3_SQL = f"""WITH {_VERSIONS_CTE}
SELECT tbl, row_key, family, qualifier, ts, value, CAST(version AS INTEGER) AS version
FROM versions WHERE version <= 3"""


def retain_family_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History trimmed to each family's version limit."""
    return C.retain_versions(store_cells(spark, tables_dir), FAMILY_VERSION_LIMITS, 1) \
        .select(*VERSION_COLUMNS)


RETAIN_FAMILY_VERSIONS_SQL = f"""WITH {_VERSIONS_CTE}
SELECT tbl, row_key, family, qualifier, ts, seq, value FROM versions
WHERE version <= CASE family WHEN 'items' THEN 3 WHEN 'stock' THEN 3 WHEN 'order' THEN 5 ELSE 1 END"""


def get_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cells of a list of row keys; unknown keys return nothing."""
    return _latest(C.get_rows(store_cells(spark, tables_dir), ROW_KEYS_TO_GET))


GET_STORE_ROWS_SQL = f"""WITH {_LATEST_CTE} SELECT * FROM latest
WHERE row_key IN ('ridgeway.alma', 'gel pens', 'no.such.key')"""


def customer_selected_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest customer cells of family addr and of the column order:numb."""
    cells = C.select_columns(store_cells(spark, tables_dir, "customer"),
                             families=["addr"], columns=[("order", "numb")])
    return _latest(cells)


CUSTOMER_SELECTED_COLUMNS_SQL = f"""WITH {_LATEST_CTE} SELECT * FROM latest
WHERE tbl = 'customer' AND (family = 'addr' OR (family = 'order' AND qualifier = 'numb'))"""


def scan_cart_key_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cart cells with start <= row_key < stop in byte order."""
    start, stop = CART_KEY_RANGE
    return _latest(C.scan_range(store_cells(spark, tables_dir, "cart"), start, stop))


SCAN_CART_KEY_RANGE_SQL = f"""WITH {_LATEST_CTE} SELECT * FROM latest
WHERE tbl = 'cart' AND row_key >= 'k' AND row_key < 'n'"""


def first_cart_rows(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """All latest cells of the first ``n`` cart rows in key order."""
    return _latest(C.limit_row_keys(store_cells(spark, tables_dir, "cart"), n))


FIRST_CART_ROWS_SQL = f"""WITH {_LATEST_CTE}
SELECT * FROM latest WHERE tbl = 'cart' AND row_key IN (
  SELECT DISTINCT row_key FROM store_cells WHERE tbl = 'cart' ORDER BY row_key LIMIT 50)"""


def count_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows holding at least one cell, per store table."""
    return C.count_row_keys(store_cells(spark, tables_dir))


COUNT_STORE_ROWS_SQL = """
SELECT tbl, count(DISTINCT row_key) AS row_count FROM store_cells GROUP BY tbl"""


def cart_cells_qualifier_prefix(spark: SparkSession, tables_dir: str, prefix: str = "st") -> DataFrame:
    """Latest cart cells whose qualifier starts with ``prefix``."""
    cells = store_cells(spark, tables_dir, "cart").where(F.col("qualifier").startswith(prefix))
    return _latest(cells)


CART_CELLS_QUALIFIER_PREFIX_SQL = f"""WITH {_LATEST_CTE} SELECT * FROM latest
WHERE tbl = 'cart' AND starts_with(qualifier, 'st')"""


def cart_cells_value_at_least(spark: SparkSession, tables_dir: str, minimum: int = 8) -> DataFrame:
    """Latest cart cells whose integer value is at least ``minimum``; the value
    test follows version selection, so an old large quantity does not count."""
    latest = _latest(store_cells(spark, tables_dir, "cart"))
    return latest.where(int_text("value") >= minimum)


CART_CELLS_VALUE_AT_LEAST_SQL = f"""WITH {_LATEST_CTE} SELECT * FROM latest
WHERE tbl = 'cart' AND regexp_matches(value, '^[+-]?[0-9]+$')
  AND TRY_CAST(value AS BIGINT) >= 8"""


def customers_as_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A typed customer table over the latest customer cells."""
    t = C.cells_to_table(store_cells(spark, tables_dir, "customer"), {
        "city": ("addr", "city"), "state": ("addr", "state"),
        "order_numb": ("order", "numb"), "order_date": ("order", "date"),
    }, key_name="customer")
    return t.select("customer", "city", "state", int_text("order_numb").alias("order_numb"),
                    F.try_to_date("order_date", "yyyy-MM-dd").alias("order_date"))


CUSTOMERS_AS_TABLE_SQL = f"""WITH {_LATEST_CTE}
SELECT row_key AS customer,
  max(value) FILTER (WHERE family = 'addr' AND qualifier = 'city') AS city,
  max(value) FILTER (WHERE family = 'addr' AND qualifier = 'state') AS state,
  max(CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$') THEN TRY_CAST(value AS BIGINT) END)
      FILTER (WHERE family = 'order' AND qualifier = 'numb') AS order_numb,
  max(TRY_CAST(try_strptime(value, '%Y-%m-%d') AS DATE))
      FILTER (WHERE family = 'order' AND qualifier = 'date') AS order_date
FROM latest WHERE tbl = 'customer' GROUP BY row_key"""


def customers_by_city_pattern(spark: SparkSession, tables_dir: str, pattern: str = "^[A-M]") -> DataFrame:
    """Whole customer rows whose latest city matches ``pattern``; rows without a
    city pass."""
    return C.filter_rows_by_column(store_cells(spark, tables_dir, "customer"), "addr", "city",
                                   lambda v: v.rlike(pattern)).select(*LATEST_COLUMNS)


CUSTOMERS_BY_CITY_PATTERN_SQL = f"""WITH {_LATEST_CTE}
SELECT * FROM latest l WHERE tbl = 'customer' AND NOT EXISTS (
  SELECT 1 FROM latest c WHERE c.tbl = 'customer' AND c.row_key = l.row_key
    AND c.family = 'addr' AND c.qualifier = 'city' AND NOT regexp_matches(c.value, '^[A-M]'))"""


def nest_cart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested record per cart row: family -> qualifier -> ts -> value."""
    return C.nest_rows(store_cells(spark, tables_dir, "cart")).select("row_key", "cells")


def cart_key_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest cart cells as key-sorted files split at the split keys,
    one folder per range, and return the cells with their range id."""
    latest = C.latest_cells(store_cells(spark, tables_dir, "cart")) \
        .select("row_key", "family", "qualifier", "ts", "value")
    path = fresh_path(spark, "cart-key-ranges")
    write_key_ranges(latest, path, "row_key", CART_SPLIT_KEYS, ["family", "qualifier"])
    return spark.read.parquet(path).select(
        F.col("range_id").cast("int"), "row_key", "family", "qualifier", "ts", "value")


CART_KEY_RANGES_SQL = f"""WITH {_LATEST_CTE}
SELECT CAST(CASE WHEN row_key < 'i' THEN 0 WHEN row_key < 'p' THEN 1 ELSE 2 END AS INTEGER) AS range_id,
       row_key, family, qualifier, ts, value FROM latest WHERE tbl = 'cart'"""


def _puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mutations(spark, tables_dir, "put").where(
        F.col("family").isNotNull() & F.col("qualifier").isNotNull()).select(*VERSION_COLUMNS)


def upsert_store_puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the put mutations as versions and publish the merged store."""
    merged = C.upsert_cells(store_cells(spark, tables_dir), _puts(spark, tables_dir))
    return _publish(spark, merged, "store-upserted")


UPSERT_STORE_PUTS_SQL = """
WITH u AS (SELECT tbl, row_key, family, qualifier, ts, seq, value FROM store_cells
           UNION ALL
           SELECT tbl, row_key, family, qualifier, ts, seq, value FROM store_mutations
           WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL)
SELECT tbl, row_key, family, qualifier, ts, seq, value FROM (
  SELECT *, row_number() OVER (PARTITION BY tbl, row_key, family, qualifier, ts
                               ORDER BY seq DESC) AS rn FROM u) WHERE rn = 1"""


def delete_store_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the delete mutations and publish the store without deleted cells."""
    deletes = mutations(spark, tables_dir, "delete")
    kept = C.collapse_versions(C.delete_cells(store_cells(spark, tables_dir), deletes))
    return _publish(spark, kept, "store-deleted")


DELETE_STORE_CELLS_SQL = """
WITH d AS (SELECT * FROM store_mutations WHERE op = 'delete'),
kept AS (SELECT * FROM store_cells c WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.tbl = c.tbl AND d.row_key = c.row_key AND c.ts <= d.ts
    AND (d.family IS NULL OR (d.family = c.family AND (d.qualifier IS NULL OR d.qualifier = c.qualifier)))))
SELECT tbl, row_key, family, qualifier, ts, seq, value FROM (
  SELECT *, row_number() OVER (PARTITION BY tbl, row_key, family, qualifier, ts
                               ORDER BY seq DESC) AS rn FROM kept) WHERE rn = 1"""


def increment_stock_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply increments to counters, write the new values as cell versions and
    return each counter's new value."""
    result = _publish(spark, C.increment_cells(store_cells(spark, tables_dir),
                                               mutations(spark, tables_dir, "increment")), "store-counters")
    written = result.where(F.col("new_value").isNotNull()).select(
        "tbl", "row_key", "family", "qualifier", "ts", "seq", F.col("new_value").cast("string").alias("value"))
    write_parquet(written, fresh_path(spark, "store-increments"))
    return result.select("tbl", "row_key", "family", "qualifier", "increments", "new_value")


INCREMENT_STOCK_COUNTERS_SQL = f"""WITH {_LATEST_CTE},
i AS (SELECT tbl, row_key, family, qualifier, count(*) AS increments,
             sum(CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$') THEN TRY_CAST(value AS BIGINT) END) AS delta,
             bool_or(NOT coalesce(regexp_matches(value, '^[+-]?[0-9]+$'), false)) AS bad
      FROM store_mutations WHERE op = 'increment' GROUP BY 1, 2, 3, 4)
SELECT i.tbl, i.row_key, i.family, i.qualifier, i.increments,
  CAST(CASE WHEN bad THEN NULL
       WHEN l.value IS NULL THEN delta
       WHEN regexp_matches(l.value, '^[+-]?[0-9]+$') THEN TRY_CAST(l.value AS BIGINT) + delta END AS BIGINT)
    AS new_value
FROM i LEFT JOIN latest l USING (tbl, row_key, family, qualifier)"""


def conditional_stock_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply check-and-put requests in seq order per column; write the applied
    ones as cell versions and report every request's outcome."""
    requests = mutations(spark, tables_dir, "check_put")
    result = _publish(spark, C.conditional_update(store_cells(spark, tables_dir), requests), "store-requests")
    applied = result.where(F.col("applied")).select(*VERSION_COLUMNS)
    write_parquet(applied, fresh_path(spark, "store-check-puts"))
    return result.select("seq", "tbl", "row_key", "family", "qualifier", "applied", "value_after")


def apply_store_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole mutation log in seq order and publish the resulting store."""
    log = read_table(spark, tables_dir, "store_mutations")
    result = C.apply_mutations(store_cells(spark, tables_dir), log)
    return _publish(spark, result, "store-applied")


def latest_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Columns whose latest value differs between two states of a store, with both values."""
    keys = C.column_keys(before)
    old = C.latest_cells(before).select(*keys, F.col("value").alias("old_value"), F.lit(True).alias("_old"))
    new = C.latest_cells(after).select(*keys, F.col("value").alias("new_value"), F.lit(True).alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    same = F.col("_old") & F.col("_new") & F.col("old_value").eqNullSafe(F.col("new_value"))
    return old.join(new, keys, "full").where(~F.coalesce(same, F.lit(False))).select(
        *keys, change.alias("change"), "old_value", "new_value")


def store_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mutation log changed in the store, column by column, published as a table."""
    changes = latest_changes(store_cells(spark, tables_dir), apply_store_mutations(spark, tables_dir))
    return spark.read.parquet(write_parquet(changes, fresh_path(spark, "store-changes")))


def cart_stock_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, what open carts ask for against the stock on hand, to see which orders can't be filled.

    Only whole quantities count.  Both kinds of cells are summed per product in one pass.
    """
    cells = store_cells(spark, tables_dir)
    wanted = (F.col("tbl") == "cart") & (F.col("family") == "items")
    stocked = (F.col("tbl") == "inventory") & (F.col("family") == "stock") & (F.col("qualifier") == "quantity")
    latest = C.latest_cells(cells.where(wanted | stocked))
    amounts = latest.select(F.when(stocked, F.col("row_key")).otherwise(F.col("qualifier")).alias("product"),
                            stocked.alias("stocked"), int_text("value").alias("amount")).where("amount IS NOT NULL")
    ordered = F.when(~F.col("stocked") & (F.col("amount") > 0), F.col("amount"))
    sums = amounts.groupBy("product").agg(F.count(ordered).alias("carts"), F.coalesce(F.sum(ordered), F.lit(0)).alias("wanted"),
                                          F.max(F.when(F.col("stocked"), F.col("amount"))).alias("in_stock"))
    return sums.withColumn("shortfall", F.greatest(F.col("wanted") - F.coalesce("in_stock", F.lit(0)), F.lit(0)))


CART_STOCK_CHECK_SQL = """
WITH latest AS (
  SELECT tbl, row_key, family, qualifier, arg_max(value, (ts, seq)) AS value FROM store_cells GROUP BY ALL),
q AS (
  SELECT CASE WHEN tbl = 'cart' THEN qualifier ELSE row_key END AS product, tbl, value::BIGINT AS n FROM latest
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND
    ((tbl = 'cart' AND family = 'items') OR (tbl = 'inventory' AND family = 'stock' AND qualifier = 'quantity')))
SELECT product, count(*) FILTER (WHERE tbl = 'cart' AND n > 0) AS carts,
       coalesce(sum(n) FILTER (WHERE tbl = 'cart' AND n > 0), 0)::BIGINT AS wanted,
       max(n) FILTER (WHERE tbl = 'inventory') AS in_stock,
       greatest(coalesce(sum(n) FILTER (WHERE tbl = 'cart' AND n > 0), 0)
                - coalesce(max(n) FILTER (WHERE tbl = 'inventory'), 0), 0)::BIGINT AS shortfall
FROM q GROUP BY product"""


def store_version_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store table and family: columns, versions, and the mean and largest
    number of versions per column, for choosing retention limits.

    Versions are counted after collapsing equal timestamps of a column; both
    aggregation levels combine partially before their shuffles.
    """
    versions = C.collapse_versions(store_cells(spark, tables_dir))
    per_column = versions.groupBy("tbl", "row_key", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("n"))
    return per_column.groupBy("tbl", "family").agg(
        F.count(F.lit(1)).alias("columns"), F.sum("n").cast("bigint").alias("versions"),
        F.avg(F.col("n").cast("double")).alias("avg_versions"), F.max("n").alias("max_versions"))


STORE_VERSION_PROFILE_SQL = """
WITH v AS (SELECT DISTINCT tbl, row_key, family, qualifier, ts FROM store_cells),
c AS (SELECT tbl, family, row_key, qualifier, count(*) AS n FROM v GROUP BY ALL)
SELECT tbl, family, count(*) AS columns, CAST(sum(n) AS BIGINT) AS versions, avg(n) AS avg_versions,
       max(n) AS max_versions FROM c GROUP BY tbl, family"""
