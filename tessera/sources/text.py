"""Landed text files as DataFrames of lines.

Two inputs produce the same ``(path, line_no, line)`` shape:

* :func:`read_text_lines` reads a folder of text files with Spark's text source,
  which splits large files across tasks, and tags each line with its file.
* :func:`blob_lines` decodes whole files held as binary rows: the shape of
  Spark's ``binaryFile`` source and of a landed-files table.  Each file is
  decoded and exploded inside one task, so files are never gathered on the
  driver.

Line separators are explicit because the inputs mix line feeds, carriage
return plus line feed, and bare carriage returns.  A separator at the very end
of a file starts no further line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from tessera.functions import decimal_text, int_text

LF = "\n"
CR = "\r"
CRLF = "\r\n"

_REGEX = {LF: "\n", CR: "\r", CRLF: "\r\n"}


def read_landed(spark: SparkSession, files_table: str, kind: str | None = None) -> DataFrame:
    """Rows ``(path, kind, content)`` of a landed-files Parquet table, optionally
    of one kind; the filter is pushed into the Parquet scan."""
    df = spark.read.parquet(files_table)
    return df.where(F.col("kind") == kind) if kind is not None else df


def decode_text(content: Column, encoding: str = "UTF-8") -> Column:
    """Binary file content to text.  ``UTF-16`` honours a byte-order mark.

    Bytes that are not UTF-8 become replacement characters, so that one such byte
    costs at most its line.
    """
    if encoding == "UTF-8":
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content, encoding)


def split_lines(text: Column, sep: str = LF) -> Column:
    """Text to an array of lines, dropping the empty piece after a final separator."""
    parts = F.split(text, _REGEX.get(sep, sep), -1)
    return F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, F.lit(1), F.size(parts) - 1)
    ).otherwise(parts)


def blob_lines(files: DataFrame, sep: str = LF, encoding: str = "UTF-8",
               path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``(path, line_no, line)`` for every line of every file row.

    ``line_no`` is 1-based within its file, so ``(path, line_no)`` identifies a
    line even when two files hold identical text.
    """
    lines = split_lines(decode_text(F.col(content_col), encoding), sep)
    return files.select(
        F.col(path_col).alias("path"), F.posexplode(lines).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no") + 1)


def blob_text(files: DataFrame, encoding: str = "UTF-8",
              path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``(path, text)``: whole decoded files, for record formats that span lines."""
    return files.select(F.col(path_col).alias("path"),
                        decode_text(F.col(content_col), encoding).alias("text"))


def read_text_lines(spark: SparkSession, folder: str, sep: str = LF,
                    glob: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """``(path, line)`` for every line of the text files below ``folder``.

    Spark's text source splits big files into several tasks; the file of each
    line comes from the hidden ``_metadata`` column.  ``encoding`` may also be
    ``UTF-16LE`` or ``UTF-16BE``: lines are then cut at the encoded separator, which
    must be CR plus LF, since the bytes of a single LF can also lie across two letters.
    A byte-order mark is removed; one of the other byte order fails the job.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", sep)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    path = F.col("_metadata.file_path").alias("path")
    if encoding == "UTF-8":
        return reader.text(folder).select(path, F.col("value").alias("line"))
    if encoding not in ("UTF-16LE", "UTF-16BE") or sep != CRLF:
        raise ValueError("lines are read as UTF-8, or as UTF-16LE or UTF-16BE with CRLF separators")
    # The text source hands on the bytes between separators as they are.
    rows = reader.option("encoding", encoding).text(folder).select(path, F.col("value").cast("binary").alias("bytes"))
    mark, other = (b"\xff\xfe", b"\xfe\xff") if encoding == "UTF-16LE" else (b"\xfe\xff", b"\xff\xfe")
    start = F.substring("bytes", 1, 2)
    content = (F.when(start == F.lit(other), F.raise_error(F.concat(F.lit(f"not {encoding}: "), "path")).cast("binary"))
               .when(start == F.lit(mark), F.expr("substring(bytes, 3)")).otherwise(F.col("bytes")))
    return rows.select("path", F.decode(content, encoding).alias("line"))


def file_name(path: Column | str) -> Column:
    """The last component of a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def split_records(lines: DataFrame, sep: str, arity: int, names: list[str],
                  first_integer: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split lines on a literal separator, keeping empty fields.

    A line is accepted when it has exactly ``arity`` fields (and, with
    ``first_integer``, an integer first field); the first ``len(names)`` fields
    are returned under ``names``.  Returns ``(records, rejected_lines)`` where
    rejected lines carry a ``reason``.
    """
    import re

    fields = F.split(F.col("line"), re.escape(sep), -1)
    first = F.element_at(fields, 1)
    reason = F.when(F.size(fields) != arity, F.lit("field_count"))
    if first_integer:
        reason = reason.when(~first.rlike(r"^[+-]?[0-9]+\z"), F.lit("bad_key"))
    tagged = lines.select("*", fields.alias("_f"), reason.alias("reason"))
    records = tagged.where(F.col("reason").isNull()).select(
        *[F.element_at("_f", i + 1).alias(n) for i, n in enumerate(names)])
    return records, tagged.where(F.col("reason").isNotNull()).drop("_f")


def read_double_colon(spark: SparkSession, folder: str, arity: int, names: list[str]):
    """``::``-separated records from text files below ``folder``, with the
    rejected lines (wrong number of fields or non-integer id)."""
    return split_records(read_text_lines(spark, folder), "::", arity, names)


def parse_delimited(lines: DataFrame, schema: str, sep: str = ",", nulls: Sequence[str] = ("", "NULL")) -> DataFrame:
    """Lines split at ``sep`` into the typed columns of ``schema``, bad ones marked.

    No quoting or escaping is applied.  A field that is one of ``nulls`` is null.  A line
    is ``rejected`` if it has another number of fields, or a number column holds
    anything but a decimal number of its type, white space around it aside; its typed
    columns are then null where they can't be read.  ``nulls`` counts the null fields.
    The other columns of ``lines`` stay.
    """
    import re

    types = StructType.fromDDL(schema)
    fields = F.split(F.col("line"), re.escape(sep), -1)
    texts = [F.try_element_at(fields, F.lit(i + 1)) for i in range(len(types))]
    texts = [F.when(~text.isin(*nulls), text) for text in texts]
    rejected, typed = F.size(fields) != len(types), []
    for field, text in zip(types, texts):
        if field.dataType == StringType():
            typed.append(text.alias(field.name))
            continue
        read = int_text if isinstance(field.dataType, IntegralType) else decimal_text
        number = read(F.regexp_replace(text, r"^\s+|\s+$", ""), field.dataType.simpleString())
        rejected = rejected | (text.isNotNull() & number.isNull())
        typed.append(number.alias(field.name))
    missing = sum((text.isNull().cast("int") for text in texts), F.lit(0))
    return lines.select("*", *typed, rejected.alias("rejected"), missing.alias("nulls"))


def whitespace_fields(lines: DataFrame, positions: dict, null_marker: str | None = None) -> DataFrame:
    """Pick fields by 1-based position from lines split on runs of white space
    (after trimming).  ``positions`` maps output names to positions; a missing
    field or the ``null_marker`` gives null, and values stay text."""
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    fields = F.split(trimmed, r"\s+", -1)
    cols = []
    for name, pos in positions.items():
        v = F.try_element_at(fields, F.lit(pos))
        if null_marker is not None:
            v = F.when(v == null_marker, F.lit(None)).otherwise(v)
        cols.append(v.alias(name))
    return lines.select("path", *cols)


def double_colon_job(spark: SparkSession, folder: str, output: str, arity: int,
                     names: list[str]) -> dict[str, str]:
    """Job entry: read ``::`` records below ``folder``; write the accepted
    records and the number of rejected lines per reason below ``output``."""
    records, rejected = read_double_colon(spark, folder, arity, names)
    records.write.parquet(f"{output}/records")
    rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines")) \
        .write.parquet(f"{output}/rejected")
    return {"records": f"{output}/records", "rejected": f"{output}/rejected"}
