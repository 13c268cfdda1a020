"""Budget ledgers: yearly surplus extremes, totals and spreadsheet export cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import int_text
from tessera.operators.pipe import PYTHON, pipe_rows
from tessera.operators.stats import labelled_extremes
from tessera.session import fresh_path
from tessera.sources.sinks import write_parquet
from tessera.sources.text import (
    CRLF,
    LF,
    blob_lines,
    read_landed,
    read_text_lines,
    whitespace_fields,
)

# A year label: four digits, or the transition quarter 'TQ'.
LABEL_PATTERN = r"^([0-9]{4}|TQ)\z"
# The ledger totals program, run with the executors' Python from their installed package.
TOTALS_COMMAND = (PYTHON, "-m", "tessera.plans.programs.ledger_totals")


def _landed(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return read_landed(spark, f"{tables_dir}/landed_files.parquet", kind)


def ledger_rows(lines: DataFrame) -> DataFrame:
    """Counting ledger lines as ``(path, label, surplus)``.

    A line is trimmed and split on runs of white space; field 1 is the year
    label and field 4 the surplus.  It counts when the label is four digits or
    'TQ' and the surplus is an integer (dotted nulls and short lines do not).
    """
    picked = whitespace_fields(lines, {"label": 1, "surplus": 4})
    rows = picked.select("path", "label", int_text("surplus").alias("surplus"))
    return rows.where(F.col("label").rlike(LABEL_PATTERN) & F.col("surplus").isNotNull())


def surplus_extremes(rows: DataFrame) -> DataFrame:
    """Per ledger: counted lines, lowest and highest surplus with their labels
    (smallest label on ties) and the exact mean."""
    return labelled_extremes(rows, ["path"], "surplus", "label").select(
        "path", "lines", "min_surplus", "min_label", "max_surplus", "max_label", "mean_surplus")


def surplus_extremes_job(spark: SparkSession, input_folder: str, output: str) -> str:
    """Job entry: ledger files below ``input_folder``; one result row per ledger
    written to ``output``."""
    return write_parquet(surplus_extremes(ledger_rows(read_text_lines(spark, input_folder))), output)


def budget_surplus_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest yearly surplus with year labels, and the mean, per ledger."""
    rows = ledger_rows(blob_lines(_landed(spark, tables_dir, "receipts"), LF))
    path = write_parquet(surplus_extremes(rows), fresh_path(spark, "ledger-extremes"))
    return spark.read.parquet(path)



def surplus_totals(spark: SparkSession, rows: DataFrame, command=None) -> DataFrame:
    """Per ledger totals computed by an external program fed the ledger's rows,
    grouped by path and sorted, as tab-separated text."""
    command = command or list(TOTALS_COMMAND)
    schema = ("path string, total bigint, lines bigint, mean_surplus bigint, "
              "min_surplus bigint, max_surplus bigint")
    return pipe_rows(spark, rows.select("path", "label", "surplus"), command, schema,
                     key=["path"], order=["label"])


def budget_surplus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, count, truncated mean, minimum and maximum surplus per ledger."""
    rows = ledger_rows(blob_lines(_landed(spark, tables_dir, "receipts"), LF))
    return surplus_totals(spark, rows)


def clean_budget_export(lines: DataFrame) -> DataFrame:
    """Typed yearly receipts, outlays and surplus from spreadsheet export lines.

    Fields are tab-separated; quotes and thousands separators are removed from
    fields 2 to 4.  Kept lines have a four-digit or 'TQ' label and an integer
    surplus, which drops headings, footnotes, year ranges and estimates.
    """
    fields = F.split(F.col("line"), "\t", -1)

    def cleaned(i: int):
        return int_text(F.regexp_replace(F.try_element_at(fields, F.lit(i)), '[",]', ""))

    rows = lines.select("path", F.element_at(fields, 1).alias("year"),
                        cleaned(2).alias("receipts"), cleaned(3).alias("outlays"),
                        cleaned(4).alias("surplus"))
    return rows.where(F.col("year").rlike(LABEL_PATTERN) & F.col("surplus").isNotNull())


def budget_export_job(spark: SparkSession, input_folder: str, output: str, encoding: str = "UTF-16LE") -> str:
    """Job entry: UTF-16 exports below ``input_folder`` cleaned into ``output``.

    A large export is read by several tasks.  Spreadsheets write ``UTF-16LE``; an
    export whose byte-order mark says otherwise fails the job.
    """
    lines = read_text_lines(spark, input_folder, CRLF, encoding=encoding)
    return write_parquet(clean_budget_export(lines), output)


def budget_export_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed UTF-16 budget exports and write them as a table."""
    lines = blob_lines(_landed(spark, tables_dir, "budget_export"), CRLF, "UTF-16")
    path = write_parquet(clean_budget_export(lines), fresh_path(spark, "budget-export"))
    return spark.read.parquet(path)
