"""Stream partitions of a DataFrame through an external program.

The one place where RDDs are used: a user's program reads tab-separated lines
on standard input and writes tab-separated lines on standard output, like a
streaming map or reduce step.  With key columns, rows are hash-partitioned by
key and sorted, so the program sees each key's rows together and in order and
can keep constant memory per key.

Fields are written so that any text comes through: a tab, line feed, carriage
return or backslash is ``\\t``, ``\\n``, ``\\r`` or ``\\\\``, and a missing value is
``\\N``.  A program's output is read by the same rules.

The command is resolved on the executor: the placeholder ``{python}`` becomes
the executor's own Python interpreter, so ``["{python}", "-m", "pkg.module"]``
runs a module of the package installed on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.session import ship_package

PYTHON = "{python}"


ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
MISSING = "\\N"


def read_field(text: str) -> str | None:
    """The value of a field as the program wrote it."""
    if text == MISSING:
        return None
    if "\\" not in text:
        return text
    marks = {written[1]: plain for plain, written in ESCAPES.items()}
    return re.sub(r"\\(.)", lambda m: marks.get(m[1], m[0]), text)


def write_field(value: str | None) -> str:
    """A value as a field of one line."""
    return MISSING if value is None else value.translate(str.maketrans(ESCAPES))


def _run_program(command: list[str], width: int):
    """A partition function feeding lines to ``command`` and yielding the fields of its output."""

    def run(lines):
        import os
        import subprocess
        import sys
        import threading

        argv = [sys.executable if part == PYTHON else part for part in command]
        env = dict(os.environ, PYTHONPATH=os.pathsep.join(p for p in sys.path if p))
        proc = subprocess.Popen(argv, stdin=subprocess.PIPE, stdout=subprocess.PIPE, env=env)
        failed = []

        def feed():
            try:
                for line in lines:
                    proc.stdin.write(line.encode() + b"\n")
                proc.stdin.close()
            except BrokenPipeError:
                pass  # The program has read enough, or has failed: its status tells.
            except BaseException as error:
                failed.append(error)
                proc.kill()  # It must not take the rows so far for all of them.

        writer = threading.Thread(target=feed, daemon=True)
        writer.start()
        try:
            for out in proc.stdout:
                fields = out.decode().removesuffix("\n").split("\t")
                if len(fields) != width:
                    raise ValueError(f"program {argv!r} wrote {len(fields)} fields where {width} are due: {out!r}")
                yield tuple(map(read_field, fields))
            writer.join()
            status = proc.wait()
        finally:
            proc.kill()
        if failed:
            raise RuntimeError(f"the rows for program {argv!r} broke off") from failed[0]
        if status:
            raise RuntimeError(f"program {argv!r} exited with status {status}")

    return run


def pipe_rows(spark: SparkSession, df: DataFrame, command: Sequence[str], schema: str,
              key: Sequence[str] = (), order: Sequence[str | Column] = ()) -> DataFrame:
    """Feed rows as tab-separated text to ``command`` and parse its output.

    ``schema`` is a DDL string for the program's output columns; a value that isn't
    of its column's type fails the job.  So do a program that exits with an error or
    writes another number of fields, and an error in the rows on their way to it:
    a result is whole, or there is none.  Spark retries such a task like any other.
    """
    ship_package(spark)
    rows = df
    if key:
        rows = rows.repartition(*key).sortWithinPartitions(*key, *order)

    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        for plain, written in ESCAPES.items():
            text = F.replace(text, F.lit(plain), F.lit(written))
        return F.coalesce(text, F.lit(MISSING))

    types = StructType.fromDDL(schema)
    lines = rows.select(F.concat_ws("\t", *map(field, df.columns)).alias("line"))
    found = lines.rdd.map(lambda row: row[0]).mapPartitions(_run_program(list(command), len(types)))
    texts = spark.createDataFrame(found, StructType([StructField(f.name, StringType()) for f in types]))
    return texts.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in types))
