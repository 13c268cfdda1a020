import random
import re

import pytest

from tessera.llm import decontamination
from tests.llm.conftest import prose

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_by_hand(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window):
    words, hit, found = words_by_hand(text), set(), set()
    for item, item_text in items:
        wanted = words_by_hand(item_text)
        size = min(window, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), hit, sorted(found)


def made_up_items():
    rng = random.Random(2)
    items = [(i, prose(50 + i, 5 + 3 * i)) for i in range(12)]
    return items + [(20, "Ünder Ground!"), (21, "a a a a a a a a a a a a"), (22, None), (23, "... !"), (24, "one"), (25, items[3][1])], rng


@pytest.mark.parametrize("settings", [{}, {"PASS_BYTES": 300}, {"PART_BYTES": 40}])
def test_equal_to_comparing_every_window(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(decontamination, name, value)
    items, rng = made_up_items()
    docs = [(0, None), (1, ""), (2, "a " * 25), (3, "some words ONE two under"), (4, "x, ünder-ground")]
    for i in range(5, 60):
        parts = [prose(i, 20)]
        for _ in range(rng.randrange(3)):
            words = (rng.choice(items)[1] or "").split()
            start = rng.randrange(len(words) + 1)
            parts += [" ".join(words[start:start + rng.randrange(1, 20)]).upper(), prose(i + 100, 3)]
        docs.append((i, "\n".join(parts)))
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: (r["n_words"], {w for a, b in r["hits"] for w in range(a, b)}, r["items"]) for r in found.collect()}
    want = {doc: by_hand(text, items, 10) for doc, text in docs}
    assert got == want and sum(1 for _, hit, _ in want.values() if hit) > 15
    assert all(a[1] < b[0] for r in found.collect() for a, b in zip(r["hits"], r["hits"][1:]))


def test_odd_documents(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(7, prose(3, 200)[100:400]), (None, "ann lee")], "item_id long, text string")
    clean = decontamination.remove_contaminated(odd_docs, benchmark)
    assert clean.schema == odd_docs.schema and clean.count() == odd_docs.count() - 3
    assert decontamination.find_passages(odd_docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0
    assert decontamination.find_passages(no_docs, benchmark).count() == 0
