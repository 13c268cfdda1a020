"""University records: attribute statistics and a two-pass Pearson correlation.

Records span several lines and end with ``))``.  A record is kept when it
names both attributes and holds no ``%``; an attribute's value is the first
integer after the attribute word on the first line that contains the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import int_div, int_text
from tessera.operators.stats import centered_sums, pearson_from_sums
from tessera.session import fresh_path
from tessera.sources.sinks import write_parquet
from tessera.sources.text import blob_text, read_landed

RECORD_END = "))"
ATTRIBUTES = ("verbal", "math")


def records_from_text(texts: DataFrame) -> DataFrame:
    """``(path, record)``: the text up to and including each ``))``; text after
    the last ``))`` is not a record."""
    pieces = F.split(F.col("text"), r"\)\)", -1)
    complete = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    return texts.select("path", F.explode(complete).alias("record")) \
        .withColumn("record", F.concat(F.col("record"), F.lit(RECORD_END)))


def read_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, record)`` from a folder, splitting files on ``))`` with the text
    source, so big files are split across tasks.

    The source also gives the text after a file's last ``))``.  A file has such a
    rest when its pieces and as many separators are longer than the file; that
    last piece is then no record.
    """
    pieces = spark.read.option("recursiveFileLookup", "true").option("lineSep", RECORD_END).text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("file_size"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"), "value")
    rests = pieces.groupBy("path").agg(
        F.sum(F.octet_length("value") + len(RECORD_END)).alias("covered"), F.max("file_size").alias("file_size"),
        F.max("place").alias("place")).where(F.col("covered") > F.col("file_size")).select("path", "place")
    return pieces.join(rests, ["path", "place"], "left_anti").select(
        "path", F.concat("value", F.lit(RECORD_END)).alias("record"))


def attribute_value(record, word: str):
    """The first integer after ``word`` on the first line containing it."""
    rest = F.regexp_extract(record, f"{word}([^\\n]*)", 1)
    return int_text(F.regexp_extract(rest, r"(-?[0-9]+)", 1), "int")


def kept_records(records: DataFrame, x: str = "verbal", y: str = "math",
                 exclude: str | None = "%") -> DataFrame:
    """Records naming both attributes (and without ``exclude``), with values."""
    r = F.col("record")
    cond = r.contains(x) & r.contains(y)
    if exclude:
        cond = cond & ~r.contains(exclude)
    kept = records.where(cond).select(attribute_value(r, x).alias(x), attribute_value(r, y).alias(y))
    return kept.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def attribute_stats(kept: DataFrame, attributes=ATTRIBUTES) -> DataFrame:
    """Per attribute: records, minimum, maximum and truncated mean."""
    long = kept.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("v")) for a in attributes])).alias("a")) \
        .select("a.attribute", "a.v")
    agg = long.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("records"), F.min("v").alias("min_value"),
        F.max("v").alias("max_value"), F.sum(F.col("v").cast("bigint")).alias("_sum"))
    return agg.select("attribute", "records", "min_value", "max_value",
                      int_div("_sum", "records").cast("int").alias("mean_value"))


def score_correlation(kept: DataFrame, x: str = "verbal", y: str = "math") -> DataFrame:
    """Pearson correlation about the truncated means, in two passes.

    Pass one aggregates the records to their truncated means (two numbers,
    handed to the second pass as constants); pass two sums exact deviations.
    """
    means = kept.agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(x).cast("bigint")).alias("_sx"),
                     F.sum(F.col(y).cast("bigint")).alias("_sy")) \
        .select(int_div("_sx", "_n").alias("mx"), int_div("_sy", "_n").alias("my")).first()
    sums = centered_sums(kept, x, y, means["mx"] or 0, means["my"] or 0)
    return pearson_from_sums(sums).select(
        "records", F.col("sxx").cast("bigint"), F.col("syy").cast("bigint"),
        F.col("sxy").cast("bigint"), "correlation")


def write_correlation(records: DataFrame, x: str, y: str, output: str) -> str:
    """Correlation of attributes ``x`` and ``y`` over the kept records, written
    to ``output``."""
    return write_parquet(score_correlation(kept_records(records, x, y), x, y), output)


def correlation_job(spark: SparkSession, input_folder: str, output: str,
                    x: str = "verbal", y: str = "math") -> str:
    """Job entry: records below ``input_folder``, attribute names ``x`` and
    ``y``, result written to ``output``."""
    return write_correlation(read_record_files(spark, input_folder), x, y, output)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_landed(spark, f"{tables_dir}/landed_files.parquet", "universities")
    return records_from_text(blob_text(files))


def university_attribute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and truncated mean of verbal and math scores."""
    return attribute_stats(kept_records(_records(spark, tables_dir)))


def university_score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of verbal and math scores about the truncated means."""
    path = write_correlation(_records(spark, tables_dir), "verbal", "math",
                             fresh_path(spark, "university-correlation"))
    return spark.read.parquet(path)
