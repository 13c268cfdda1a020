import random
import re
from collections import Counter

import pytest

from tessera.llm import phrases


def by_hand(rows, top, min_count):
    """Collocations counted phrase by phrase."""
    words, counts, found = Counter(), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            counts.update((lang, *run[i:i + size]) for size in range(1, 6) for i in range(len(run) - size + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    inner = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    for (lang, *phrase), a in candidates.items():
        if (lang, *phrase) in inner:
            continue
        cuts = [(counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
        score, _, left, right = min((1000 * a * words[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, " ".join(phrase), a, left, right, words[lang], score))
    found.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    result = []
    for lang, *rest in found:
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], *rest))
    return result


def made_up_texts():
    """Random words with set phrases among them, odd white space and odd words."""
    rng = random.Random(5)
    common = ["the", "The", "of", "und", "é", "日本", "\x01odd", "x\x1fy", "a" * 70]
    fixed = ["new york city hall", "as soon as possible", "the the the the the the", "mark\tof\x01 it"]
    rows = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(common) for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "de", None, "x y"]), "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for p in parts)))
    return rows + [("en", None), ("en", ""), ("en", " .,. "), (None, "tail without end")]


@pytest.mark.parametrize("settings", [{}, {"NAMED_WORDS": 3}, {"CHUNK_DOCS": 7, "CHUNK_WORDS": 5}])
def test_equal_to_counting_every_phrase(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(phrases, name, value)
    rows = made_up_texts()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), 40, min_count=12).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = by_hand(rows, 40, 12)
    assert len(want) > 60 and sorted(map(tuple, got)) == sorted(want)


def test_scores_beyond_64_bits(spark, monkeypatch):
    """Counts as of a huge corpus, put in place of real ones."""
    big = 3 * 10**12
    words = spark.createDataFrame([("en", b"a", big), ("en", b"b", big)], "lang string, word binary, count long")
    counted = spark.createDataFrame([("en", "a b", 2, big - 1), ("en", "a", 1, big), ("en", "b", 1, big)],
                                    "lang string, phrase string, size int, count long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (words, counted))
    row = phrases.collocations(words.selectExpr("lang", "'' AS text"), 5).first()
    assert row["score"] == 1000 * (big - 1) * 2 * big // (big * big)


def test_short_names_are_unique_and_plain():
    names = [phrases.short_name(i) for i in range(70000)]
    assert len(set(names)) == len(names) and not any(b in name for name in names for b in (b"\1", b" "))
    assert [len(names[i]) for i in (0, 253, 254, 64769, 64770)] == [1, 1, 2, 2, 3]


def test_odd_documents(odd_docs, no_docs):
    assert phrases.collocations(odd_docs, 10, min_count=3).count() > 0
    assert phrases.collocations(no_docs, 10).count() == 0
