"""Making a user's scalar function available to SQL.

A function written as a SQL expression is registered as a SQL function: it is
inlined into every plan and runs as generated JVM code.  A Python function is
registered as a vectorised (Arrow batch) pandas function, the fast path for
logic SQL cannot express.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> str:
    """``CREATE TEMPORARY FUNCTION name(params) RETURNS returns RETURN body``.

    Example: ``register_sql_function(spark, "year_of", "d STRING", "STRING",
    "substring_index(d, '/', -1)")``; usable in SELECT, WHERE and GROUP BY.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return name


def register_pandas_function(spark: SparkSession, name: str, fn: Callable, returns: str) -> str:
    """Register ``fn`` (pandas Series in, Series out) under ``name`` for SQL."""
    from pyspark.sql.functions import pandas_udf

    spark.udf.register(name, pandas_udf(fn, returns))
    return name
