"""Byte-pair encoding with reuse of text chunks that documents share.

A rolling hash over the last 16 bytes cuts each text where its content says so,
so a passage that many documents hold falls into the same chunks wherever it
stands.  Each chunk is encoded once and looked up afterwards.  Near its ends the
ids may be wrong, since tokens there depend on what lies beyond the cut.  So every
join is encoded again, over a window that grows until it agrees with the ids of the
chunks on both sides: at white space after a visible character, where a new piece of
text begins for the tokeniser whatever stands around it.  A chunk without such a
place becomes part of the window.  The result is exactly the encoding of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import utf8
from tessera.session import ship_package
from tessera.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A cut falls on one byte in this many, on average; a power of two.
CHUNK_BYTES = 1024
#: Bytes of text and ids that a task remembers in each of its two generations.
REMEMBERED_BYTES = 48 << 20

#: Longer runs of white space go around the split pattern, which would run out of memory on them.
LONG_BLANK = 100_000

_MIX = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
_BLANK = np.isin(np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20])
# All white space there is, as the split pattern knows it.
_LONG_RUN = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{%d,}" % LONG_BLANK)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _load(ranks_file: bytes) -> tuple[tiktoken.Encoding, pa.Array, pa.Array]:
    """The encoding, and each id's bytes and decimal text with a comma."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    special = {END_OF_TEXT: len(ranks)}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    tokens = [*sorted(ranks, key=ranks.get), END_OF_TEXT.encode()]
    return encoding, pa.array(tokens, pa.large_binary()), pa.array([b"%d," % i for i in range(len(tokens))], pa.large_binary())


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text of any kind and length."""
    if len(text) < LONG_BLANK:
        return encoding.encode_to_numpy(text, allowed_special="all")
    parts, start = [], 0
    for run in _LONG_RUN.finditer(text):
        # The last character of a run belongs to the word after it, if there is one.
        end = run.end() if run.end() == len(text) or text.startswith(END_OF_TEXT, run.end()) else run.end() - 1
        parts += [encoding.encode_to_numpy(text[start:run.start()], allowed_special="all"),
                  np.array(encoding._encode_single_piece(text[run.start():end]), dtype=np.uint32)]
        start = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[start:], allowed_special="all")])


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions at which a hash of the 16 bytes before them has its top bits clear, moved to the next character."""
    if len(data) < 16:
        return np.empty(0, dtype=np.int64)
    hashes = _MIX[data]
    for width in (1, 2, 4, 8):
        hashes = hashes[width:] + (hashes[:-width] << np.uint32(width))
    cuts = np.flatnonzero(hashes < np.uint32((1 << 32) // CHUNK_BYTES)) + 16
    for _ in range(3):
        cuts = cuts[cuts < len(data)]
        cuts = cuts + ((data[cuts] & 0xC0) == 0x80)
    return np.unique(cuts[cuts < len(data)])


def chunks(text: bytes) -> list[bytes]:
    """The text in parts, cut where its content says so."""
    edges = [0, *_cuts(np.frombuffer(text, dtype=np.uint8)).tolist(), len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:])]


def _sure_starts(data: np.ndarray) -> np.ndarray:
    """Places where a piece begins in any text around them: white space after a character that is none.

    Of characters beyond ASCII, those of two bytes from U+0400 and of three from U+4000 are taken as such.
    """
    visible = (data < 0x80) & ~_BLANK[data]
    visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xD0) & (data[:-1] < 0xE0)
    visible[2:] |= (data[2:] >= 0x80) & (data[:-2] >= 0xE4) & (data[:-2] < 0xEE)
    return np.flatnonzero(_BLANK[data[1:]] & visible[:-1]) + 1


class ChunkEncoder:
    """Encodes texts to ids, each repeated chunk only once while it is remembered."""

    def __init__(self, ranks_file: bytes):
        self.encoding, self.token_bytes, self.decimals = _load(ranks_file)
        self.token_sizes = pc.binary_length(self.token_bytes).to_numpy()
        self.recent: dict[bytes, tuple] = {}
        self.older: dict[bytes, tuple] = {}
        self.size = 0

    def _remembered(self, part: bytes, whole: bool) -> tuple[int, int, np.ndarray]:
        """Start, end and ids of a chunk without its unsure ends, or of all of it."""
        found = self.recent.get(part)
        if found is None:
            found = self.older.get(part)
            if found is None:
                found = self._whole(part) if whole else self._settled(part)
            if self.size > REMEMBERED_BYTES:
                self.older, self.recent, self.size = self.recent, {}, 0
            self.recent[part] = found
            self.size += len(part) + found[2].nbytes + 300
        return found

    def _whole(self, part: bytes) -> tuple[int, int, np.ndarray]:
        return 0, len(part), encode_text(self.encoding, part.decode())

    def _settled(self, part: bytes) -> tuple[int, int, np.ndarray]:
        sure = _sure_starts(np.frombuffer(part, dtype=np.uint8))
        if len(sure) < 2:
            return 0, 0, np.empty(0, dtype=np.uint32)
        ids = self._whole(part)[2]
        first, last = np.searchsorted(np.cumsum(self.token_sizes[ids]), sure[[0, -1]]) + 1
        return int(sure[0]), int(sure[-1]), ids[first:last]

    def encode(self, text: bytes) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.uint32)
        parts = chunks(text)
        if len(parts) == 1:
            return self._remembered(text, whole=True)[2]
        found, start, settled = [], 0, 0
        for part in parts:
            first, last, ids = self._remembered(part, whole=False)
            if last:
                # The join: from the last sure place before this chunk to the first one in it.
                found += [self._whole(text[settled:start + first])[2], ids]
                settled = start + last
            start += len(part)
        return np.concatenate([*found, self._whole(text[settled:])[2]])

    def decode(self, ids: np.ndarray) -> bytes:
        return self._joined(self.token_bytes, ids)

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers joined by commas."""
        return self._joined(self.decimals, ids)[:-1]

    @staticmethod
    def _joined(table: pa.Array, ids: np.ndarray) -> bytes:
        if not len(ids):
            return b""
        # The values of the taken rows lie one after another in a single buffer.
        taken = table.take(pa.array(ids))
        return taken.buffers()[2].to_pybytes()[:pc.sum(pc.binary_length(taken)).as_py()]


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``n_tokens`` and ``ids`` of the whole text.

    A null text counts as empty and has no ids.  ``<|endoftext|>`` in a text is the
    special token.  Columns of ``docs`` that are named like a result are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    others = [c for c in docs.columns if c not in ("text", "n_tokens", "ids")]
    source = docs.select(*others, "text")
    schema = source.drop("text").schema.add("n_tokens", T.LongType()).add("ids", T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(text) for text in utf8(part.column(part.num_columns - 1))]
                counts = np.array([len(x) for x in ids], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(counts), lists], names=schema.names)

    return source.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The columns of ``encoded`` but ``ids``, with the ``text`` that the ids stand for."""
    spark = encoded.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    others = [c for c in encoded.columns if c not in ("text", "ids")]
    source = encoded.select(*others, "ids")
    schema = source.drop("ids").schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(ranks.value)
        for batch in batches:
            texts = [encoder.decode(np.asarray(ids or [], dtype=np.uint32)).decode(errors="replace")
                     for ids in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)


def encoding_digests(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per encoded document the SHA-256 of its ids (decimal, comma-joined) and of the text they decode to."""
    import hashlib

    spark = encoded.sparkSession
    ranks = spark.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(ranks.value)
        for batch in batches:
            lists = batch.column("ids")
            flat, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            ids_sha, text_sha = [], []
            for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                ids_sha.append(hashlib.sha256(encoder.decimal(flat[a:b])).hexdigest())
                text_sha.append(hashlib.sha256(encoder.decode(flat[a:b]).decode(errors="replace").encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), pa.array(ids_sha), pa.array(text_sha)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every stored document."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return encoding_digests(encode_documents(docs))
