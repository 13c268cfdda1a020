"""Writers: tables, delimited text, JSON lines, Parquet and key-range files.

Writers default to Spark's ``errorifexists`` mode: they never replace what is
already at a location they were given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_options(columns: Sequence[str]) -> dict[str, str]:
    """Parquet options that let a search for single values of ``columns`` skip row groups without them.

    A Bloom filter is kept per row group, as large as its distinct values need.  It helps
    where the values of every file span the whole range, so that their bounds exclude none.
    """
    return {"parquet.bloom.filter.adaptive.enabled": "true"} | {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] = (), lookup_by: Sequence[str] = ()) -> str:
    """Write Parquet files (optionally one folder per partition value).

    Later searches for single values of the ``lookup_by`` columns skip row groups without them.
    """
    writer = df.write.mode(mode)
    if lookup_by:
        writer = writer.options(**lookup_options(lookup_by))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """One JSON object per row."""
    df.write.mode(mode).json(path)
    return path


def write_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
                    mode: str = "errorifexists") -> str:
    """Headerless delimited text without quoting.

    ``single_file`` merges the output into one file through one task; use it
    only for results whose size is already bounded (reports, not raw data).
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("sep", sep).option("header", "false")
     .option("quote", "").option("escape", "").option("emptyValue", "")
     .csv(path))
    return path


def range_id(key: Column | str, splits: Sequence[str]) -> Column:
    """Index of the key range holding ``key``, for sorted split keys.

    Range 0 holds keys below ``splits[0]``, range i keys in
    ``[splits[i-1], splits[i])``.  Strings compare as unsigned UTF-8 bytes.
    """
    k = F.col(key) if isinstance(key, str) else key
    expr = F.lit(len(splits))
    for i in range(len(splits) - 1, -1, -1):
        expr = F.when(k < F.lit(splits[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def write_key_ranges(df: DataFrame, path: str, key: str, splits: Sequence[str],
                     sort_by: Sequence[str] = (), mode: str = "errorifexists") -> DataFrame:
    """Write rows into one folder per key range, sorted by key inside each file.

    Rows are range-partitioned on the key (sampled bounds, no global sort on the
    driver), so each task writes sorted runs of one key interval and every
    range folder holds key-ordered files.
    """
    with_range = df.withColumn("range_id", range_id(key, splits))
    order = [key, *sort_by]
    (with_range.repartitionByRange("range_id", *order)
     .sortWithinPartitions("range_id", *order)
     .write.mode(mode).partitionBy("range_id").parquet(path))
    return with_range


def save_table(df: DataFrame, name: str, mode: str = "errorifexists",
               partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Publish a DataFrame as a catalog table."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name
