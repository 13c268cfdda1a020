"""Near-duplicate documents by SimHash fingerprints and covering anchors.

A document's fingerprint has 64 bits; near copies differ in few of them.  To
find all pairs within three bits without comparing everything with everything,
each half of the fingerprint is looked at by itself: two fingerprints within
three bits are within one bit in at least one half.  Within a half, the anchors
are the words of a covering code: the perfect binary [23, 12] code with covering
radius 3 on the lower 23 bits, and every pattern of the other 9.  A half-word's
home is its nearest anchor.  A fingerprint is entered at its home and is sent as
a visitor to every anchor within the covering radius plus one that can be the
home of a half-word one bit away (about 14 of two million).  So each pair of
near fingerprints meets at the home of either, and is compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import utf8, written
from tessera.llm.components import connected_components
from tessera.session import ship_package
from tessera.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints compared with each other in one group; larger anchors are tiled.
TILE = 4096

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the [23, 12] code.
GENERATOR = 0b101011100011
CODE_BITS = 23


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if over half the shingle hashes set it.

    Shingles are runs of ``shingle_words`` lower-cased words, repeats included; a
    shorter text is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(size)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles),
                         dtype=">u8", count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (a hash) and ``fingerprint`` (as a signed long) of every document; null text is empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in utf8(batch.column(2))),
                                 dtype=np.uint64, count=batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values)],
                                             ["doc_id", "text_key", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, text_key long, fingerprint long"))


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word, as a polynomial over GF(2), by the generator."""
    words = words.copy()
    for bit in range(CODE_BITS - 1, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _nearest_errors() -> np.ndarray:
    """For each of the 2,048 remainders the one error pattern of at most three bits."""
    bits = [0, *(1 << i for i in range(CODE_BITS))]
    patterns = np.unique([a ^ b ^ c for a in bits for b in bits for c in bits])
    patterns = patterns[np.bitwise_count(patterns) <= 3]
    table = np.zeros(2048, dtype=np.int64)
    table[_remainder(patterns)] = patterns
    return table


def _homes(halves: np.ndarray, errors: np.ndarray) -> np.ndarray:
    return halves ^ errors[_remainder(halves & ((1 << CODE_BITS) - 1))]


def anchor_entries(batch: pa.RecordBatch, errors: np.ndarray) -> pa.RecordBatch:
    """The anchors of each fingerprint: one home and its visits per half."""
    prints = batch.column("fingerprint").to_numpy().view(np.uint64)
    flips = np.concatenate([[0], 1 << np.arange(32)]).astype(np.int64)
    rows, anchors, homes = [], [], []
    for half in (0, 1):
        words = (prints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        near = np.sort(_homes(words[:, None] ^ flips, errors), axis=1)
        first = np.ones(near.shape, dtype=bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        row, _ = np.nonzero(first)
        rows += [np.arange(len(words)), row]
        anchors += [_homes(words, errors) | half << 32, near[first] | half << 32]
        homes += [np.ones(len(words), dtype=bool), np.zeros(len(row), dtype=bool)]
    row = pa.array(np.concatenate(rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(anchors)), pa.array(np.concatenate(homes)),
         batch.column("fingerprint").take(row), batch.column("first_id").take(row)],
        ["anchor", "home", "fingerprint", "first_id"])


def _group_links(groups: np.ndarray, home: np.ndarray, prints: np.ndarray, ids: np.ndarray,
                 max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join near fingerprints within each run of equal ``groups``.

    Compares row i with row i + 1, i + 2, ... for all runs at once and keeps a
    pair only if it joins two parts that were apart, so a run of n rows gives
    fewer than n links.
    """
    parent = np.arange(len(groups))
    left, right = [], []

    def roots(rows: np.ndarray) -> np.ndarray:
        while True:
            up = parent[rows]
            if np.array_equal(up, rows):
                return rows
            rows = up

    rows, step = np.arange(len(groups)), 1
    while len(rows):
        rows = rows[rows + step < len(groups)]
        rows = rows[groups[rows] == groups[rows + step]]
        other = rows + step
        near = (home[rows] != home[other]) & (np.bitwise_count(prints[rows] ^ prints[other]) <= max_distance)
        a, b = rows[near], other[near]
        if len(a):
            apart = roots(a) != roots(b)
            for i, j in zip(a[apart].tolist(), b[apart].tolist()):
                x, y = i, j
                while parent[x] != x:
                    parent[x] = x = parent[parent[x]]
                while parent[y] != y:
                    parent[y] = y = parent[parent[y]]
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    left.append(i)
                    right.append(j)
        step += 1
    left, right = np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)
    real = ids[left] != ids[right]
    return ids[left[real]], ids[right[real]]


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` between ``first_id`` of distinct fingerprints within ``max_distance`` bits.

    The links connect exactly the fingerprints that chains of near pairs connect;
    pairs that such links already join are left out.  An anchor with more than
    ``tile`` entries is split into tiles of homes times visitors, each a group of
    its own, so that no task holds a large anchor whole.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("anchors of two halves find distances up to 3")
    ship_package(prints.sparkSession)
    errors = _nearest_errors()

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                yield anchor_entries(batch.slice(start, 4096), errors)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Rows arrive sorted by group: all but the last group of a batch are complete.
            groups = batch.column("tile_key").to_numpy()
            last = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if last:
                yield from links_of([*held, batch.slice(0, last)])
                held = []
            elif held and len(groups) and held[-1].column("tile_key")[-1].as_py() != groups[0]:
                yield from links_of(held)
                held = []
            held.append(batch.slice(last))
        yield from links_of(held)

    def links_of(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts) if parts else None
        if table is not None and table.num_rows:
            a, b = _group_links(table["tile_key"].to_numpy(), table["home"].to_numpy(),
                                table["fingerprint"].to_numpy().view(np.uint64),
                                table["first_id"].to_numpy(), max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    entries = prints.select("fingerprint", "first_id").mapInArrow(
        enter, "anchor long, home boolean, fingerprint long, first_id long")
    large = (entries.groupBy("anchor").count().where(F.col("count") > tile)
             .select("anchor", F.ceil(F.col("count") / tile).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    across = F.sequence(F.lit(0), parts - 1)
    tiles = F.when(F.col("home"), F.transform(across, lambda i: part * parts + i)).otherwise(
        F.transform(across, lambda i: i * parts + part))
    keyed = (entries.join(large, "anchor", "left")
             .select("home", "fingerprint", "first_id", "anchor", F.explode(tiles).alias("tile"))
             .select(F.when(F.col("tile") == 0, F.col("anchor"))
                     .otherwise(F.xxhash64("anchor", "tile")).alias("tile_key"),
                     "home", "fingerprint", "first_id"))
    return (keyed.repartition("tile_key").sortWithinPartitions("tile_key")
            .mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id reachable over
    links.  Repeated rows give repeated results.  Texts that are null or have no
    word share fingerprint 0.  A row without an id gets the component of its
    fingerprint, null if no row with an id has that fingerprint.
    """
    prints = written(fingerprints(docs, shingle_words, id_col, text_col).drop("text_key"), "fingerprints")
    distinct = written(prints.where("doc_id IS NOT NULL").groupBy("fingerprint")
                       .agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, max_distance), "a", "b")
    labels = (distinct.join(groups, distinct["first_id"] == groups["node"], "left")
              .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(labels, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Documents with only one row of each near-duplicate group, that of smallest id.

    Groups are made of texts, whatever their ids: if an id stands for different
    texts, each stays or goes with its own group.  Rows without an id are copies like
    any other, and one of them stays only if no row of the group has an id.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    distinct = written(fingerprints(docs, shingle_words).groupBy("fingerprint").agg(F.min(row).alias("first")),
                       "first-rows")
    nodes = distinct.select("fingerprint", F.col("fingerprint").alias("first_id"))
    groups = connected_components(near_links(nodes, max_distance), "a", "b")
    leaders = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
               .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first"))
               .select(F.struct("first.doc_id", "first.text_key").alias("row_key")))
    # As one column, the document can hold any names without meeting the row's key.
    keyed = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
                        .alias("row_key"), F.struct(*docs.columns).alias("doc"))
    return keyed.join(leaders, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every stored document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
