"""Rule-based cleaning of texts, line by line before document by document.

Every line is judged by its own: symbols in place of words, shouting, rows of
menu items, well-known page furniture, repeats of earlier lines.  Lines that fail
are removed.  Only then is the document judged, by how much text it lost and by
whether what is left is long and varied enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import utf8
from tessera.session import ship_package
from tessera.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document that loses a larger share of its characters than this is rejected.
MAX_LOST = 0.4

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
#: Ends of sentences, quotes and brackets, in ASCII and as the last UTF-8 bytes of typographic ones.
LINE_ENDS = (b".", b"!", b"?", b":", b";", b",", b'"', b"'", b")", "”".encode(), "»".encode(), "…".encode(), "。".encode())
#: Phrases that pages carry around their text.
FURNITURE = re.compile(
    rb"(?i)cookie policy|accept (all )?cookies|privacy policy|terms of (use|service)|enable javascript"
    rb"|all rights reserved|sign (in|up) (to|for)|subscribe to our|share (this|on) |skip to (main )?content|lorem ipsum")
MENU = re.compile(rb"\s(?:[|>/]|\xc2\xbb|\xc2\xb7)\s")
SENTENCE_END = re.compile(rb"[.!?,;:]\s")


def line_fault(line: bytes) -> str | None:
    """Why a line with words isn't running text, or None."""
    words = line.count(b" ") + 1
    if len(line) - len(line.translate(None, SYMBOLS)) > words:
        return "symbols"
    if len(MENU.findall(line)) >= max(2, 0.4 * words):
        return "navigation"
    if words <= 30 and FURNITURE.search(line):
        return "boilerplate"
    if words >= 4:
        upper = sum(line.count(c) for c in (b"E", b"T", b"A", b"O", b"I", b"N", b"S", b"R"))
        lower = sum(line.count(c) for c in (b"e", b"t", b"a", b"o", b"i", b"n", b"s", b"r"))
        if upper > lower or line.count(b"!") > 0.3 * words:
            return "shouting"
    if words >= 12 and not line.rstrip().endswith(LINE_ENDS) and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def clean_lines(text: bytes) -> tuple[bytes, int]:
    """The text without failed lines, and the number of characters in its words that went with them."""
    seen: set[bytes] = set()
    kept, lost = [], 0
    for line in text.split(b"\n"):
        if not line.strip():
            kept.append(line)
        elif line in seen or line_fault(line):
            lost += len(line.translate(None, WHITE_SPACE))
        else:
            seen.add(line)
            kept.append(line)
    return b"\n".join(kept), lost


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), dtype=np.int64, count=len(words))
    # Number the pairs first, so that triples never exceed the range of a long.
    pairs = np.unique(codes[:-1] * len(known) + codes[1:], return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(known) + codes[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    inside = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        inside[shift:shift + len(again)] |= again
    return int(inside.sum())


RESULT = [("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()),
          ("n_dup_lines", T.LongType()), ("n_repeat_words", T.LongType()), ("base_failed", T.BooleanType()),
          ("kept", T.BooleanType()), ("lost_share", T.DoubleType()), ("clean_text", T.StringType())]


def judge(text: bytes, with_text: bool = True) -> tuple:
    """The measures and the verdict of one text, in the order of ``RESULT``."""
    words = text.split()
    # UTF-8 continuation bytes don't start a character.
    chars = len(text.decode()) - (len(text) - len(text.translate(None, WHITE_SPACE)))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    clean, lost = clean_lines(text)
    share = lost / max(1, len(text.translate(None, WHITE_SPACE)))
    return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated, failed,
            not failed and share <= MAX_LOST, share, clean.decode() if with_text else None)


def clean_documents(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``doc_id``, measures, verdict (``kept``), share of text lost and ``clean_text`` of every document.

    Null and empty texts have no words and fail.  With ``with_text`` false the
    clean text is null, which saves moving it when only the verdict is wanted.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, t) for n, t in RESULT)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64(), pa.string()]
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                columns = zip(*(judge(t, with_text) for t in utf8(part.column(1))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every stored document."""
    docs = read_table(spark, tables_dir, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    return clean_documents(docs, with_text=False).drop("clean_text")
