"""Finds benchmark passages in documents by searching for all of them at once.

The strings looked for are windows of consecutive words of the benchmark's items.  The
search is that of Wu and Manber, with words for letters: a table says for each block
of words how far the search may jump ahead, since no string could end sooner.  Only
where a block ends some string are the strings with that ending, and then with the
same beginning, compared word by word.  Most words of a clean text are never looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import utf8, written
from tessera.session import ship_package
from tessera.sources.tables import read_table

WINDOW = 10
#: Words in a block of the jump table.
BLOCK = 2
#: Text of benchmark items that is searched for in one pass over the documents.
PASS_BYTES = 4 << 20
#: Longer texts are searched part by part.
PART_BYTES = 4 << 20

# A to Z become small letters; other ASCII characters that are no letters or digits part words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


class StringSearch:
    """Jump table and buckets for strings that all have ``length`` words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK, length)
        self.jumps: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, dict[tuple, set]]] = {}

    def add(self, string: tuple[bytes, ...], item: str | None) -> None:
        size = self.block
        for end in range(size, self.length + 1):
            block = string[end - size:end]
            self.jumps[block] = min(self.jumps.get(block, self.length), self.length - end)
        by_start = self.buckets.setdefault(string[-size:], {}).setdefault(string[:size], {})
        by_start.setdefault(string, set()).add(item)

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """The end of each occurrence in ``words``, with the items that hold the string."""
        length, size, jumps = self.length, self.block, self.jumps
        furthest, end, last = length - size + 1, length, len(words)
        while end <= last:
            block = tuple(words[end - size:end])
            jump = jumps.get(block, furthest)
            if jump:
                end += jump
                continue
            start = end - length
            strings = self.buckets[block].get(tuple(words[start:start + size]))
            if strings:
                items = strings.get(tuple(words[start:end]))
                if items:
                    yield end, items
            end += 1


def build_searches(items: list[tuple[str | None, str]], window: int) -> list[StringSearch]:
    """One search per length of string: ``window`` words, or all words of a shorter item."""
    searches: dict[int, StringSearch] = {}
    for item, text in items:
        words = words_of(text.encode())
        length = min(window, len(words))
        if length:
            search = searches.setdefault(length, StringSearch(length))
            for start in range(len(words) - length + 1):
                search.add(tuple(words[start:start + length]), item)
    return list(searches.values())


def _parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded part at a time."""
    plain, start = text.translate(_PLAIN), 0
    while start < len(plain):
        end = plain.find(b" ", start + PART_BYTES) if len(plain) - start > PART_BYTES else -1
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def search_text(text: bytes, searches: list[StringSearch], window: int) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, ranges of words that lie in an occurrence (end exclusive), and items found."""
    found, ranges, done, words, hit = set(), [], 0, [], bytearray()

    def settle(count: int) -> None:
        for run in re.finditer(b"\1+", hit[:count]):
            start, end = done + run.start(), done + run.end()
            if ranges and ranges[-1][1] == start:
                start = ranges.pop()[0]
            ranges.append((start, end))

    for part in _parts(text):
        # The last words of the part before may begin an occurrence that ends in this one.
        words, hit = words + part, hit + bytes(len(part))
        for search in searches:
            for end, items in search.matches(words):
                hit[end - search.length:end] = b"\1" * search.length
                found |= items
        ready = max(len(words) - window + 1, 0)
        settle(ready)
        words, hit, done = words[ready:], hit[ready:], done + ready
    settle(len(words))
    return done + len(words), ranges, found


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The columns of ``docs`` but ``text``, with what benchmark passages the whole text holds.

    ``n_words`` counts the text's words, ``hits`` holds the ranges of words (from 0,
    end exclusive) inside an occurrence of any ``window`` consecutive words of an item,
    and ``items`` the ids of those items as text, in order.  An item of fewer words is
    looked for as a whole; one without words is never found.  Null texts have no words.
    Items without an id are found, but not named.  Columns of ``docs`` that are named
    like a result are replaced.

    A pass over the documents looks for items of about ``PASS_BYTES`` of text, which
    bounds the tables of a task; a larger benchmark takes several passes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    range_type = T.StructType().add("start", T.LongType()).add("end", T.LongType())
    results = T.StructType().add("n_words", T.LongType()).add("hits", T.ArrayType(range_type)).add("items", T.ArrayType(T.StringType()))
    others = [c for c in docs.columns if c not in ("text", *results.names)]
    found = docs.select(*others, "text")
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        found = _one_pass(found, [tuple(r) for r in rows], window, others, results, last=number == passes - 1)
        if number < passes - 1:
            found = written(found, "passages")
    return found


def _one_pass(docs: DataFrame, items: list[tuple], window: int, others: list[str], results: T.StructType, last: bool) -> DataFrame:
    """Search for some items; what earlier passes found is taken up, and all but the last keep the text."""
    wanted = docs.sparkSession.sparkContext.broadcast(items)
    later = "hits" in docs.columns
    kept = others if last else [*others, "text"]
    schema = T.StructType([*docs.select(*kept).schema, *results])
    arrow = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = build_searches(wanted.value, window)
        for batch in batches:
            found = []
            for i, text in enumerate(utf8(batch.column("text"))):
                n_words, ranges, names = search_text(text, searches, window)
                if later:
                    ranges = _merged(ranges + [(r["start"], r["end"]) for r in batch.column("hits")[i].as_py()])
                    names = names | set(batch.column("items")[i].as_py())
                found.append((n_words, [{"start": a, "end": b} for a, b in ranges], sorted(names - {None})))
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c, t) for c, t in zip(columns, arrow))],
                                             names=schema.names)

    return docs.mapInArrow(run, schema)


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, with those that touch or overlap put together."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, with their columns as they were."""
    found = find_passages(docs.select(F.struct(*docs.columns).alias("document"), "text"), benchmark, window)
    return found.where(F.size("hits") == 0).select("document.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored documents hold passages of the stored benchmark, and how many of their words."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
