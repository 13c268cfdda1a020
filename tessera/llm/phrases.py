"""Phrases whose words occur together more often than chance, from a weighted de Bruijn graph.

The nodes of the graph are short phrases, and an edge is a phrase of the greatest
length, which leads from its first words to its last ones.  Only edges are counted over
the corpus.  Sorted by their words, the edges that leave a node lie side by side, so the
count of every shorter phrase is the flow out of its node: the sum of the edges that
begin with it, plus its occurrences at the end of a piece, where no whole edge starts.
Where the whole flow of a node goes into (or comes from) a single longer phrase, the
node is an inner part of an unbranched path and is merged into it.

Words are counted first.  Frequent ones get short names, which keeps the sorted edges
small, and a word too rare for any result ends the piece that it stands in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.common import written
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: Words of an edge, the longest phrase.
LONGEST = 5
MIN_COUNT = 100
#: At most this many words get short names, none of them longer than LONG_WORD bytes.
NAMED_WORDS = 1 << 17
LONG_WORD = 64
#: Documents and words that a task handles at once.
CHUNK_DOCS = 2048
CHUNK_WORDS = 1 << 20

_WORD, _BLANK, _END = 0, 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[np.frombuffer(b".,;:!?\n\v\f\r", dtype=np.uint8)] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and whether each is the last of its piece."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return pa.array([], pa.large_binary()), np.empty(0, dtype=bool)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    edges = offsets - offsets[0]
    kinds = _KINDS[data]
    inside = kinds == _WORD
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = edges[:-1][edges[:-1] < edges[1:]]
    first[text_starts] = inside[text_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return pa.array([], pa.large_binary()), np.empty(0, dtype=bool)
    last = np.maximum.reduceat(kinds, starts) == _END
    after = np.searchsorted(starts, edges[1:])
    last[after[after > 0] - 1] = True
    # Without what parts them, the words lie one after another.
    values = _LOWER[data[inside]]
    lengths = np.add.reduceat(inside, starts, dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(values)]), last


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """Chunks of the batch's texts that share a language."""
    for start in range(0, batch.num_rows, CHUNK_DOCS):
        part = batch.slice(start, CHUNK_DOCS)
        for lang in pc.unique(part.column("lang")).to_pylist():
            yield lang, part.filter(pc.equal(part.column("lang"), lang)).column("text")


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` (as bytes) and ``count`` over all texts of ``docs`` (``lang``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in _by_language(batch):
                counts = split_words(texts)[0].value_counts()
                values = counts.field("values").cast(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(values)), values, counts.field("counts")],
                                                 names=["lang", "word", "count"])

    return docs.mapInArrow(run, "lang string, word binary, count long").groupBy("lang", "word").agg(F.sum("count").alias("count"))


def short_name(number: int) -> bytes:
    """The ``number``-th shortest byte string that has neither byte 1 nor a space."""
    digits = bytearray()
    number += 1
    while number:
        number, digit = divmod(number - 1, 254)
        digits.append(digit if digit < 1 else digit + 1 if digit < 31 else digit + 2)
    return bytes(digits)


class WordNames:
    """Names for pairs of language and word; a pair without a short one is spelled out after a byte 1."""

    def __init__(self, pairs: list[tuple[str, bytes]], complete: bool):
        self.pairs, self.complete = pairs, complete

    def encoder(self):
        names = pa.array([short_name(i) for i in range(len(self.pairs))], pa.large_binary())
        places: dict[str, list[int]] = {}
        for i, (lang, _) in enumerate(self.pairs):
            places.setdefault(lang, []).append(i)
        tables = {lang: (pa.array([self.pairs[i][1] for i in rows], pa.large_binary()), names.take(pa.array(rows)))
                  for lang, rows in places.items()}

        def encode(lang: str, words: pa.Array) -> pa.Array:
            """Names of words; null for those that are too rare."""
            known, short = tables.get(lang, (pa.array([], pa.large_binary()), pa.array([], pa.large_binary())))
            found = short.take(pc.index_in(words, value_set=known))
            unknown = pc.is_null(found)
            if self.complete:
                unknown = pc.and_(unknown, pc.greater(pc.binary_length(words), LONG_WORD))
            if not pc.any(unknown).as_py():
                return found
            spelled = pc.binary_join_element_wise(pa.scalar(b"\1" + lang.encode().hex().encode() + b"\1", pa.large_binary()),
                                                  words, pa.scalar(b"", pa.large_binary()))
            return pc.if_else(unknown, spelled, found)

        return encode

    def decoder(self):
        pairs = {short_name(i): pair for i, pair in enumerate(self.pairs)}

        def decode(names: bytes) -> tuple[str, list[bytes]]:
            """Language and words of a phrase of names."""
            found = []
            for name in names.split(b" "):
                if name.startswith(b"\1"):
                    lang, word = name[1:].split(b"\1", 1)
                    found.append((bytes.fromhex(lang.decode()).decode(), word))
                else:
                    found.append(pairs[name])
            return found[0][0], [word for _, word in found]

        return decode


def name_words(counts: DataFrame, min_count: int) -> WordNames:
    """Short names for the most frequent words, in a number and length that don't grow with the corpus."""
    frequent = counts.where((F.col("count") >= min_count) & (F.length("word") <= LONG_WORD))
    rows = frequent.orderBy(F.desc("count"), "lang", "word").limit(NAMED_WORDS + 1).collect()
    return WordNames([(r["lang"], bytes(r["word"])) for r in rows[:NAMED_WORDS]], complete=len(rows) <= NAMED_WORDS)


def graph_edges(docs: DataFrame, names: WordNames, longest: int = LONGEST) -> DataFrame:
    """``edge`` and ``count``: phrases of ``longest`` named words, or fewer (two at least) at the end of a piece.

    Names are followed by a space each.  Equal edges of a chunk of text come as one row.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = wanted.value.encoder()
        for batch in batches:
            for lang, texts in _by_language(batch):
                words, last = split_words(texts)
                for start in range(0, len(words), CHUNK_WORDS):
                    # Edges that start here may end among the words after it; nothing follows the last word.
                    named = encode(lang, words.slice(start, CHUNK_WORDS + longest - 1))
                    size = min(CHUNK_WORDS, len(words) - start)
                    known, goes_on = np.zeros((2, size + longest), dtype=bool)
                    known[:len(named)] = pc.is_valid(named).to_numpy(zero_copy_only=False)
                    goes_on[:len(named)] = ~last[start:start + len(named)]
                    going, places, columns = known[:size], np.arange(size), []
                    for step in range(longest):
                        if step:
                            going = going & goes_on[step - 1:step - 1 + size] & known[step:step + size]
                        columns.append(named.take(pa.array(places + step, mask=~going)))
                    kept = pc.is_valid(columns[1])
                    joined = pc.binary_join_element_wise(*(c.filter(kept) for c in columns), pa.scalar(b"", pa.large_binary()),
                                                         pa.scalar(b" ", pa.large_binary()), null_handling="skip")
                    counts = joined.value_counts()
                    yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.binary()), counts.field("counts")],
                                                     names=["edge", "count"])

    return docs.mapInArrow(run, "edge binary, count long")


def node_flows(edges: pa.Array, counts: np.ndarray, min_count: int, longest: int = LONGEST) -> tuple[list[bytes], list[int]]:
    """Counts of the phrases that sorted edges begin with.

    A phrase whose edges all lie inside the batch is left out if it is too rare; the
    first and last of the batch may go on in the next one and always come.
    """
    edges = edges.cast(pa.large_binary())
    bounds = np.frombuffer(edges.buffers()[1], dtype=np.int64)[edges.offset:edges.offset + len(edges) + 1]
    data = np.frombuffer(edges.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
    ends = np.flatnonzero(data == 0x20)
    bounds = bounds - bounds[0]
    first = np.searchsorted(ends, bounds)
    lengths = np.diff(np.concatenate([[-1], ends])) - 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data[data != 0x20])])
    ids = words.dictionary_encode().indices.to_numpy()
    size = np.diff(first)
    new = np.zeros(len(edges), dtype=bool)
    new[0] = True
    phrases, sums = [], []
    for length in range(1, longest + 1):
        word = np.full(len(edges), -1)
        has = size >= length
        word[has] = ids[first[:-1][has] + length - 1]
        new[1:] |= word[1:] != word[:-1]
        if length == 1:
            continue
        starts = np.flatnonzero(new)
        total = np.add.reduceat(counts, starts)
        open_end = np.zeros(len(starts), dtype=bool)
        open_end[[0, -1]] = True
        for run in np.flatnonzero(has[starts] & ((total >= min_count) | open_end)):
            row = starts[run]
            phrases.append(data[bounds[row]:ends[first[row] + length - 1]].tobytes())
            sums.append(int(total[run]))
    return phrases, sums


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of all phrases of up to ``longest`` words that occur ``min_count`` times.

    ``docs`` holds ``lang`` and ``text``, neither null.  The first table has ``lang``,
    ``word`` and ``count``, the second ``lang``, ``phrase`` (space-joined), ``size`` and
    ``count``; it holds single words too.
    """
    ship_package(docs.sparkSession)
    words = written(count_words(docs), "word-counts")
    names = name_words(words, min_count)
    wanted = docs.sparkSession.sparkContext.broadcast(names)

    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                phrases, sums = node_flows(batch.column(0), batch.column(1).to_numpy(), min_count, longest)
                yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()), pa.array(sums, pa.int64())], names=["names", "count"])

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = wanted.value.decoder()
        for batch in batches:
            rows = [decode(names) for names in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _ in rows], pa.string()), pa.array([b" ".join(w).decode() for _, w in rows], pa.string()),
                 pa.array([len(w) for _, w in rows], pa.int32()), batch.column(1)], names=["lang", "phrase", "size", "count"])

    # Ranges of edges are even parts of them, however many begin with the same words.
    edges = graph_edges(docs, names, longest).repartitionByRange("edge").sortWithinPartitions("edge")
    longer = (edges.mapInArrow(flows, "names binary, count long").groupBy("names").agg(F.sum("count").alias("count"))
              .where(F.col("count") >= min_count).mapInArrow(spelled, "lang string, phrase string, size int, count long"))
    single = words.where(F.col("count") >= min_count).select("lang", F.col("word").cast("string").alias("phrase"),
                                                             F.lit(1).alias("size"), "count")
    return words, written(longer.unionByName(single), "phrase-counts")


def collocations(docs: DataFrame, top: int, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` holds ``lang`` (null: ``und``) and ``text`` (null: empty).  A phrase has 2 to
    ``longest`` words of one piece of text, between punctuation marks or line ends, and
    occurs ``min_count`` times (``a``).  Cut in two parts that occur ``l`` and ``r`` times
    among ``n`` words, it scores ``1000 * a * n / (l * r)``, rounded down; its lowest cut
    counts, the first of several.  Phrases that only occur inside one longer phrase are
    left out.  Ties go to the greater ``a``, then to the first phrase in byte order.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words, phrases = phrase_counts(texts, min_count, longest)
    # One row per language.
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    cut = phrases.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"),
                                           F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = (cut.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
             .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("count").alias("times"))
    both = (parts.join(counts.withColumnsRenamed({"part": "left", "times": "l"}), ["lang", "left"])
            .join(counts.withColumnsRenamed({"part": "right", "times": "r"}), ["lang", "right"]))
    both = written(both.join(totals, "lang"), "phrase-parts")
    # A node whose whole flow runs through one longer phrase: its first words, or its last ones.
    merged = (both.where("size > 2 AND k = size - 1 AND l = a").select("lang", F.col("left").alias("phrase"))
              .unionByName(both.where("size > 2 AND k = 1 AND r = a").select("lang", F.col("right").alias("phrase"))).distinct())
    score = F.expr("(CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)))"
                   " DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = both.groupBy("lang", "phrase", "a", "n").agg(lowest).join(merged, ["lang", "phrase"], "left_anti")
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    # Parts of a language are ranked first, so that one task sees at most the best of each.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    best = (scored.withColumn("share", share).withColumn("rank", F.row_number().over(W.partitionBy("lang", "share").orderBy(*order)))
            .where(F.col("rank") <= top))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(*order))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all stored documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"), 2000)
