"""Token totals kept up to date by signed changes.

Totals by source, language and tokeniser version are sums, so a change needs only
its difference: an insert adds a document's tokens, a delete takes them away, a
revision does both.  Each batch of changes is summed to one row per group and
committed as one file under the batch's id.  The first complete commit of an id
counts; what is committed under it later, after a failure or by mistake, changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bpe import _load, encode_text, read_vocabulary
from tessera.llm.common import utf8, written
from tessera.session import fresh_path, ship_package
from tessera.sources.tables import read_table

GROUP = ["source", "lang", "tokenizer_version"]
TOTALS = ["n_docs", "n_tokens"]


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The columns of ``docs`` but ``text``, with the ``n_tokens`` of the whole text; null is empty."""
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    source = docs.select(*(c for c in docs.columns if c not in ("text", "n_tokens")), "text")
    schema = source.drop("text").schema.add("n_tokens", T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _load(ranks.value)[0]
        for batch in batches:
            counts = np.fromiter((len(encode_text(encoding, t.decode()))
                                  for t in utf8(batch.column(batch.num_columns - 1))), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts)], names=schema.names)

    return source.mapInArrow(run, schema)


def signed_totals(changes: DataFrame) -> DataFrame:
    """One row of differences per group for a batch of changes.

    ``changes`` holds ``op``, the group columns and ``n_tokens``; a ``revise`` also
    has the count it replaces in ``old_n_tokens`` and stays in its group (a document
    that changes its source or language is a delete and an insert).  Null groups
    are groups of their own, null counts are 0, and other ops are an error.
    """
    op = F.lower("op")
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_n_tokens", F.lit(0))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("op", F.lit("null"))))
    docs = (F.when(op == "insert", 1).when(op == "delete", -1).when(op == "revise", 0)
            .otherwise(unknown.cast("int")))
    tokens = F.when(op == "insert", new).when(op == "delete", -new).otherwise(new - old)
    return changes.groupBy(*GROUP).agg(F.sum(docs).cast("long").alias("n_docs"),
                                       F.sum(tokens).cast("long").alias("n_tokens"))


def commit_batch(changes: DataFrame, store: str, batch_id: int) -> None:
    """Add a batch of changes to the totals in folder ``store``.

    The differences, a row per group, go into a single file, which appears whole
    or not at all.
    """
    target = f"{store}/batch_id={int(batch_id)}/attempt={time.time_ns():020d}-{uuid.uuid4().hex}"
    signed_totals(changes).coalesce(1).write.parquet(target)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current documents and tokens per group, by the first commit of each batch; emptied groups are left out.

    A store without batches has no groups.
    """
    schema = ", ".join([*(f"{c} string" for c in GROUP), *(f"{c} long" for c in TOTALS), "batch_id long", "attempt string"])
    try:
        batches = spark.read.schema(schema).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        batches = spark.createDataFrame([], schema).withColumn("_metadata", F.struct(F.lit(None).alias("file_modification_time")))
    batches = batches.withColumn("commit", F.struct("_metadata.file_modification_time", "attempt"))
    # A row per group and commit: each batch is one small file.
    first = batches.groupBy("batch_id").agg(F.min("commit").alias("commit")).select(
        "batch_id", "commit.attempt")
    return (batches.join(first, ["batch_id", "attempt"]).groupBy(*GROUP)
            .agg(*(F.sum(c).alias(c) for c in TOTALS)).where("n_docs != 0 OR n_tokens != 0"))


def change_batches(counted: DataFrame) -> list[DataFrame]:
    """The changes by which counted documents come into the totals, as three batches.

    All are inserted with the ``estimate`` of their tokens, those marked ``late``
    without their language.  Then every estimate is revised to ``n_tokens``.  Last,
    late documents are deleted from where they were and inserted in their language.
    """
    def changes(rows: DataFrame, op: str, lang: Column, new: str, old: Column) -> DataFrame:
        return rows.select(F.lit(op).alias("op"), "source", lang.alias("lang"), "tokenizer_version",
                           F.col(new).alias("n_tokens"), old.alias("old_n_tokens"))

    none, late = F.lit(None).cast("long"), counted.where("late")
    entered = F.when(~F.col("late"), F.col("lang"))
    return [changes(counted, "insert", entered, "estimate", none),
            changes(counted, "revise", entered, "n_tokens", F.col("estimate")),
            changes(late, "delete", entered, "n_tokens", none)
            .unionByName(changes(late, "insert", F.col("lang"), "n_tokens", none))]


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokeniser version over all stored documents.

    They come in by batches of inserts, revisions and deletes, the last of which is
    committed twice, as after a failure.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "source", "lang", "text", F.lit("byte_bpe_50k").alias("tokenizer_version"),
        F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).alias("estimate"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("late"))
    batches = change_batches(written(count_tokens(docs), "token-counts"))
    store = fresh_path(spark, "token-totals")
    for batch_id, changes in [*enumerate(batches), (len(batches) - 1, batches[-1])]:
        commit_batch(changes, store, batch_id)
    return totals(spark, store)
