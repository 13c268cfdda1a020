"""Project tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Parquet keeps column pruning and predicate pushdown available to every
    query built on top of the returned DataFrame.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
