"""Small helpers shared by the corpus operations."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_path

# Words are runs of anything but the six ASCII white-space characters.  On UTF-8
# bytes ``bytes.split()`` splits at exactly these.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later steps then start from stored files: nothing upstream runs twice, and
    a lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    return pc.fill_null(column.cast(pa.string()), "").cast(pa.binary()).to_pylist()


#: Largest table, in bytes of its columns as text, that is sent to every task.
BROADCAST_BYTES = 8 << 20


def broadcast_if_bounded(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast only if its measured size is within the bound.

    Beyond it the join stays a shuffled one, whose skewed partitions adaptive
    execution splits.
    """
    row_bytes = sum((F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(0))
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
