"""Fixed-width hourly station readings bulk-loaded as key-sorted cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path
from tessera.sources.sinks import write_key_ranges
from tessera.sources.text import LF, blob_lines, read_landed, read_text_lines

READINGS = 24
FAMILY = "readings"
# Row keys at which the written cells are split into key ranges.
SPLIT_KEYS = ("WX000000010", "WX000000020", "WX000000030")


def _field(line, start: int, length: int):
    """Characters ``[start, start + length)`` (zero-based) of a line."""
    return F.substring(line, start + 1, length)


def parse_hourly(lines: DataFrame) -> DataFrame:
    """One cell per line and hour.

    Station is ``[0, 11)``, month ``[12, 14)`` and day ``[15, 17)``; the row key
    joins them.  Reading ``i`` (1..24) is ``[7i + 11, 7i + 17)`` with spaces
    trimmed, stored as text under qualifier ``vNN``.
    """
    line = F.col("line")
    key = F.concat(_field(line, 0, 11), _field(line, 12, 2), _field(line, 15, 2))
    readings = F.array(*[
        F.struct(F.lit(f"v{i:02d}").alias("qualifier"), F.trim(_field(line, 7 * i + 11, 6)).alias("value"))
        for i in range(1, READINGS + 1)])
    return lines.select(key.alias("row_key"), F.inline(readings)) \
        .select("row_key", F.lit(FAMILY).alias("family"), "qualifier", "value")


def bulk_load(cells: DataFrame, output: str, splits: Sequence[str]) -> str:
    """Write cells into key-sorted files split at ``splits``."""
    write_key_ranges(cells, output, "row_key", splits, ["qualifier"])
    return output


def hourly_job(spark: SparkSession, input_folder: str, output: str,
               splits: Sequence[str] = SPLIT_KEYS) -> str:
    """Job entry: fixed-width files below ``input_folder`` into ``output``."""
    return bulk_load(parse_hourly(read_text_lines(spark, input_folder)), output, splits)


def hourly_readings_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landed hourly readings and bulk-load them as split, sorted cells."""
    lines = blob_lines(read_landed(spark, f"{tables_dir}/landed_files.parquet", "hourly"), LF)
    path = bulk_load(parse_hourly(lines), fresh_path(spark, "hourly-cells"), SPLIT_KEYS)
    return spark.read.parquet(path).select("row_key", "family", "qualifier", "value")
