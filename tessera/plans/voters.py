"""Voter record validation, statistics and import into a cell table.

Each job works on a ``(path, line)`` DataFrame, which comes either from a
folder of landed text files (:func:`tessera.sources.text.read_text_lines`) or
from landed files held as binary rows (:func:`tessera.sources.text.blob_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions import int_text, is_int_text
from tessera.operators import cells as C
from tessera.operators.stats import integer_group_stats
from tessera.session import fresh_path
from tessera.sources.sinks import write_parquet
from tessera.sources.text import LF, blob_lines, read_landed, read_text_lines

MIN_AGE, MAX_AGE = 16, 120
# Why a line is rejected.
REASONS = ("field_count", "age_not_integer", "bad_age")
# Positional mapping of tab-separated voter fields to cell columns.
TSV_MAPPING = ("row_key", "cf1:name", "cf2:age", "cf2:party", "cf3:contribution_amount",
               "cf3:voter_number")
IMPORT_TS = 0


def landed_lines(spark: SparkSession, tables_dir: str, kind: str, sep: str = LF) -> DataFrame:
    return blob_lines(read_landed(spark, f"{tables_dir}/landed_files.parquet", kind), sep)


def validate_voters(lines: DataFrame) -> DataFrame:
    """Tag every comma-separated voter line with its party, age and, for
    invalid lines, one reason: ``field_count`` (not exactly six non-empty
    fields), ``age_not_integer`` or ``bad_age`` (outside 16..120)."""
    fields = F.array_remove(F.split(F.col("line"), ",", -1), "")
    age_text = F.try_element_at(fields, F.lit(3))
    age = int_text(age_text)
    reason = (F.when(F.size(fields) != 6, F.lit("field_count"))
              .when(~F.coalesce(is_int_text(age_text), F.lit(False)), F.lit("age_not_integer"))
              .when(age.isNull() | (age < MIN_AGE) | (age > MAX_AGE), F.lit("bad_age")))
    return lines.select("path", "line",
                        F.try_element_at(fields, F.lit(4)).alias("party"),
                        age.alias("age"), reason.alias("reason"))


def age_by_party(validated: DataFrame) -> DataFrame:
    """Per party over valid lines: voters, minimum, maximum and truncated mean age."""
    valid = validated.where(F.col("reason").isNull())
    return integer_group_stats(valid, ["party"], "age", "voters", "age", "int") \
        .select("party", "voters", "min_age", "max_age", "mean_age")


def reject_counts(validated: DataFrame) -> DataFrame:
    """Rejected lines per reason."""
    return validated.where(F.col("reason").isNotNull()).groupBy("reason") \
        .agg(F.count(F.lit(1)).alias("lines"))


def run_voter_validation(spark: SparkSession, lines: DataFrame, output: str) -> dict[str, str]:
    """Validate voter lines; quarantine rejects with their text and reason,
    write reject counts and the per-party table below ``output``.

    The lines are parsed once, into ``output``/lines, and the rejects are counted
    during that write.  It keeps the text of rejected lines only.
    """
    rejected, found = F.col("reason").isNotNull(), Observation()
    parsed = validate_voters(lines).observe(found, *(F.count_if(F.col("reason") == r).alias(r) for r in REASONS)).select(
        "party", "age", "reason", *(F.when(rejected, F.col(c)).alias(c) for c in ("path", "line")), rejected.alias("rejected"))
    landed = spark.read.schema(parsed.schema).parquet(write_parquet(parsed, f"{output}/lines", partition_by=["rejected"]))
    counts = [(reason, n) for reason, n in found.get.items() if n]
    return {
        "rejects": write_parquet(landed.where("rejected").select("path", "line", "reason"), f"{output}/rejects"),
        "reject_counts": write_parquet(spark.createDataFrame(counts, "reason string, lines long"), f"{output}/reject_counts"),
        "age_by_party": write_parquet(age_by_party(landed.where("NOT rejected")), f"{output}/age_by_party"),
    }


def voter_job(spark: SparkSession, input_folder: str, output: str) -> dict[str, str]:
    """Job entry: voter files below ``input_folder``, results below ``output``."""
    return run_voter_validation(spark, read_text_lines(spark, input_folder), output)


def voter_age_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid voters per party with minimum, maximum and truncated mean age."""
    paths = run_voter_validation(spark, landed_lines(spark, tables_dir, "voters"),
                                 fresh_path(spark, "voters"))
    return spark.read.parquet(paths["age_by_party"])


def voter_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected voter lines per reason, bad_age among them."""
    return reject_counts(validate_voters(landed_lines(spark, tables_dir, "voters")))


def run_tsv_import(spark: SparkSession, lines: DataFrame, output: str, mapping=TSV_MAPPING, ts: int = IMPORT_TS) -> dict[str, str]:
    """Import tab-separated lines as cells through a positional mapping, written
    sorted by row key, and count the skipped lines.

    Lines with exactly ``len(mapping)`` fields (empty fields kept) are imported:
    the field mapped to ``row_key`` is the key and every other field becomes the
    cell of its ``family:qualifier``.  The lines are parsed once, into
    ``output``/fields; the skipped ones are counted during that write.
    """
    fields, found = F.split(F.col("line"), "\t", -1), Observation()
    whole = F.size("fields") == len(mapping)
    parsed = lines.select(fields.alias("fields")).observe(found, F.count_if(~whole).alias("skipped_lines")).where(whole)
    landed = spark.read.parquet(write_parquet(parsed, f"{output}/fields"))
    value = {name: F.element_at("fields", i) for i, name in enumerate(mapping, 1)}
    key = value.pop("row_key")
    # Lines are fewer than cells, so they are put in key order before they fan out.
    cells = C.to_cells(landed.repartitionByRange(key), key, value, ts)
    skipped = spark.createDataFrame([(found.get.get("skipped_lines", 0),)], "skipped_lines long")
    return {"cells": write_parquet(cells.sortWithinPartitions("row_key", "family", "qualifier"), f"{output}/cells"),
            "skipped": write_parquet(skipped, f"{output}/skipped")}


def voter_tsv_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import tab-separated voter files into a cell table."""
    paths = run_tsv_import(spark, landed_lines(spark, tables_dir, "voters_tsv"), fresh_path(spark, "voter-cells"))
    return spark.read.parquet(paths["cells"]).select("row_key", "family", "qualifier", "value")


def cell_age_stats(cells: DataFrame) -> DataFrame:
    """Per party statistics of voters read back from the voter cell table.

    A row key counts when it holds exactly one distinct age and one distinct
    party value and its age is an integer.
    """
    is_age = (F.col("family") == "cf2") & (F.col("qualifier") == "age")
    is_party = (F.col("family") == "cf2") & (F.col("qualifier") == "party")
    per_row = cells.where(is_age | is_party).groupBy("row_key").agg(
        F.min(F.when(is_age, F.col("value"))).alias("_age_lo"),
        F.max(F.when(is_age, F.col("value"))).alias("_age_hi"),
        F.min(F.when(is_party, F.col("value"))).alias("_party_lo"),
        F.max(F.when(is_party, F.col("value"))).alias("_party_hi"),
    )
    ok = (F.col("_age_lo") == F.col("_age_hi")) & (F.col("_party_lo") == F.col("_party_hi"))
    rows = per_row.where(ok).select(F.col("_party_lo").alias("party"),
                                    int_text("_age_lo", "int").alias("age"))
    return integer_group_stats(rows, ["party"], "age", "voters", "age", "int") \
        .select("party", "voters", "min_age", "max_age", "mean_age")


def voter_cell_age_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per party voter statistics over the imported voter cell table."""
    return cell_age_stats(voter_tsv_to_cells(spark, tables_dir))
