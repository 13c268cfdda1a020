"""Landed delimited files of several kinds into one typed table per kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path
from tessera.sources.text import decode_text, parse_delimited, read_landed

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
VOTERS = "id bigint, name string, age int, party string, amount double, number int"
#: Separator and columns of each kind of file.
KINDS = {
    "location": (",", "station string, latitude int, longitude int"),
    "temperature": (",", "station string, year int, month string, celsius float"),
    "temperature_wide": (",", "station string, year int, " + ", ".join(f"{m} float" for m in MONTHS)),
    "wind": (",", "year int, month string, knots float"),
    "voters": (",", VOTERS),
    "voters_tsv": ("\t", VOTERS),
}


def load_delimited(spark: SparkSession, files: DataFrame, output: str) -> DataFrame:
    """Load files (``path``, ``kind``, ``content``) below ``output`` and report on each.

    Each kind is read once and written once: ``<kind>/rejected=false`` is its typed
    table, with the path of each row, and ``<kind>/rejected=true`` holds the rejected
    lines as text.  Lines may end in LF, CR or CRLF; empty ones don't count.  The report
    has one row per file: ``lines``, ``loaded``, ``rejected``, and ``nulls``, the null
    fields of loaded lines.
    """
    reports = []
    for kind, (sep, schema) in KINDS.items():
        found = files.where(F.col("kind") == kind)
        lines = found.select("path", F.explode(F.split(decode_text(F.col("content")), r"\r\n|\r|\n", -1)).alias("line"))
        rows = parse_delimited(lines.where("line != ''"), schema, sep)
        # Only rejected lines are needed as text.
        rows = rows.withColumn("line", F.when(F.col("rejected"), F.col("line")))
        target = f"{output}/{kind}"
        rows.write.partitionBy("rejected").parquet(target)
        reports.append(spark.read.schema(rows.schema).parquet(target).groupBy("path").agg(
            F.count("*").alias("lines"), F.count_if(~F.col("rejected")).alias("loaded"), F.count_if("rejected").alias("rejected"),
            F.sum(F.when(~F.col("rejected"), F.col("nulls"))).alias("nulls")))
    counted = reports[0]
    for report in reports[1:]:
        counted = counted.unionByName(report)
    paths = files.where(F.col("kind").isin(*KINDS)).select("path", "kind")
    return paths.join(counted, "path", "left").select(
        "path", "kind", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "loaded", "rejected", "nulls")))


def delimited_files_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed delimited file into the table of its kind; lines loaded and rejected per file."""
    return load_delimited(spark, read_landed(spark, f"{tables_dir}/landed_files.parquet"), fresh_path(spark, "delimited"))


_NUMBER = {"int": ("^[+-]?[0-9]+$", "INTEGER"), "bigint": ("^[+-]?[0-9]+$", "BIGINT"),
           "float": (r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$", "FLOAT"), "double": (r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$", "DOUBLE")}


def _lines_sql(kind: str) -> str:
    sep, schema = KINDS[kind]
    types = [column.split()[1] for column in schema.split(", ")]
    sep = "chr(9)" if sep == "\t" else f"'{sep}'"
    bad, nulls = [f"len(f) <> {len(types)}"], []
    for i, kind_of in enumerate(types, 1):
        nulls.append(f"(coalesce(f[{i}], '') IN ('', 'NULL'))::INT")
        if kind_of != "string":
            pattern, name = _NUMBER[kind_of]
            text = rf"regexp_replace(f[{i}], '^\s+|\s+$', '', 'g')"
            bad.append(f"(coalesce(f[{i}], '') NOT IN ('', 'NULL') AND (NOT regexp_matches({text}, '{pattern}')"
                       f" OR TRY_CAST({text} AS {name}) IS NULL))")
    return (f"SELECT path, ({' OR '.join(bad)}) AS bad, {' + '.join(nulls)} AS n FROM "
            f"(SELECT path, string_split(line, {sep}) AS f FROM lines WHERE kind = '{kind}')")


DELIMITED_FILES_LOAD_SQL = f"""
WITH files AS (SELECT path, kind, decode(content) AS text FROM landed_files WHERE kind IN {tuple(KINDS)}),
lines AS (SELECT path, kind, line FROM (
  SELECT path, kind, unnest(string_split(replace(replace(text, chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10))) AS line
  FROM files) WHERE line <> ''),
parsed AS ({" UNION ALL ".join(map(_lines_sql, KINDS))})
SELECT f.path, f.kind, count(p.path) AS lines, count(*) FILTER (WHERE NOT p.bad) AS loaded, count(*) FILTER (WHERE p.bad) AS rejected,
       coalesce(sum(p.n) FILTER (WHERE NOT p.bad), 0)::BIGINT AS nulls
FROM files f LEFT JOIN parsed p ON p.path = f.path GROUP BY f.path, f.kind"""
