"""Small made-up tables with the odd rows that every corpus operation must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Extra columns whose names the operations use themselves.
CLASHING = "rate double, spans string, key string, ids string, fingerprint string, size string, n_tokens string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    text = [rng.choice("the river ran over stones while many birds sang about rain and wind in tall old trees".split())
            + rng.choice(["", "", "s", "ing", "ed"]) for _ in range(words)]
    return " ".join(w + ("." if i % 11 == 10 else "") for i, w in enumerate(text)) + "."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null fields, empty and long texts, repeated rows, exact and near copies, clashing column names."""
    long_text = prose(1, 30000)
    rows = [
        (1, prose(2, 300), "en", "a", 1), (2, prose(2, 300), "en", "a", 1), (3, prose(2, 300) + " Coda.", "en", "b", 1),
        (4, prose(3, 200), None, None, None), (4, prose(3, 200), None, None, None), (5, None, "en", "a", 0),
        (6, "", "en", "b", 0), (7, " \n\t ", "en", "b", 0), (8, "x" * 50000, "en", "c", 1), (9, long_text, "en", "c", 1),
        (None, prose(4, 100), "en", "a", 1), (10, "Write to ann.lee@mail.example.org today.", "en", "a", 1),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    for column in CLASHING.split(", "):
        name, kind = column.split()
        docs = docs.selectExpr("*", f"CAST(1 AS {kind}) AS {name}")
    return docs


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
