"""Landed trade text files to a typed trades table, with a quarantine."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions import decimal_text, int_text
from tessera.session import fresh_path
from tessera.sources.sinks import save_table, write_parquet
from tessera.sources.tables import read_table
from tessera.sources.text import LF, blob_lines, read_landed, read_text_lines

FIELD_SEPARATOR = r" *, *"


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Split lines on commas with optional spaces and type the four fields;
    ``reason`` names why a line is rejected (null when accepted)."""
    f = F.split(F.col("line"), FIELD_SEPARATOR, -1)
    price = decimal_text(F.try_element_at(f, F.lit(2)))
    volume = int_text(F.try_element_at(f, F.lit(3)))
    time_ms = int_text(F.try_element_at(f, F.lit(4)))
    reason = (F.when(F.size(f) != 4, F.lit("field_count"))
              .when(price.isNull(), F.lit("bad_price"))
              .when(volume.isNull(), F.lit("bad_volume"))
              .when(time_ms.isNull(), F.lit("bad_time")))
    return lines.select("path", "line", F.element_at(f, 1).alias("symbol"), price.alias("price"),
                        volume.alias("volume"), time_ms.alias("time_ms"), reason.alias("reason"))


def ingest(parsed: DataFrame, output: str) -> dict[str, str]:
    """Write accepted trades as a table and rejected lines to a quarantine.

    Rejects are counted while the trades are written; only if there are any are
    the lines read again to set them aside.
    """
    rejected, found = F.col("reason").isNotNull(), Observation()
    trades = parsed.observe(found, F.count_if(rejected).alias("rejects")).where(~rejected)
    paths = {"trades": write_parquet(trades.select("symbol", "price", "volume", "time_ms"), f"{output}/trades")}
    rejects = parsed.where(rejected) if found.get.get("rejects") else parsed.limit(0)
    return paths | {"rejects": write_parquet(rejects.select("path", "line", "reason"), f"{output}/rejects")}


def trade_file_job(spark: SparkSession, input_folder: str, output: str) -> dict[str, str]:
    """Job entry: trade text files below ``input_folder``; the trades table and
    quarantine go below ``output``."""
    return ingest(parse_trade_lines(read_text_lines(spark, input_folder)), output)


def trade_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landed trade files into typed trades and publish them."""
    lines = blob_lines(read_landed(spark, f"{tables_dir}/landed_files.parquet", "trades_text"), LF)
    paths = ingest(parse_trade_lines(lines), fresh_path(spark, "trade-files"))
    return spark.read.parquet(paths["trades"])


def tape(trades: DataFrame, landed: DataFrame) -> DataFrame:
    """Trades of both inputs with text keys that sort by time, oldest and newest first.

    Both keys have 19 digits, so any time range is one range of keys; a time before
    1970 has none.
    """
    rows = trades.select("symbol", F.col("price").cast("double").alias("price"), "volume", "time_ms", F.lit("table").alias("source")) \
        .unionByName(landed.select("symbol", F.col("price").cast("double").alias("price"), "volume", "time_ms", F.lit("file").alias("source")))

    def key(value: Column) -> Column:
        return F.when(F.col("time_ms") >= 0, F.lpad(value.cast("string"), 19, "0"))

    return rows.select(key(F.col("time_ms")).alias("time_key"), key(F.lit((1 << 63) - 1) - F.col("time_ms")).alias("reverse_key"),
                       "symbol", F.round(F.col("price") * 100).cast("bigint").alias("price_cents"), "volume", "time_ms", "source")


def trade_tape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and landed trades as one catalog table whose files are sorted by time key."""
    rows = tape(read_table(spark, tables_dir, "trades"), trade_file_ingest(spark, tables_dir))
    name = save_table(rows.repartitionByRange("time_key").sortWithinPartitions("time_key"), f"trade_tape_{uuid.uuid4().hex[:12]}")
    return spark.table(name)
