import random

import numpy as np
import pytest

from tessera.llm import simhash
from tessera.llm.components import connected_components
from tests.llm.conftest import prose


def groups_by_hand(prints: list[int], ids: list[int], distance: int) -> dict[int, int]:
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if (x ^ y).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_each_half_word_has_one_home_within_three_bits():
    errors = simhash._nearest_errors()
    words = np.random.default_rng(1).integers(0, 1 << 32, 5000)
    homes = simhash._homes(words, errors)
    assert np.bitwise_count(words ^ homes).max() <= 3
    assert (simhash._remainder(homes & ((1 << 23) - 1)) == 0).all()


@pytest.mark.parametrize("tile", [4, 4096])
def test_links_join_what_comparing_all_pairs_joins(spark, tile):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        changed = rng.choice(prints)
        for _ in range(rng.randint(1, 5)):
            changed ^= 1 << rng.randrange(64)
        prints.append(changed)
    prints = list(dict.fromkeys(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(zip(signed, range(len(prints)))), "fingerprint long, first_id long")
    found = connected_components(simhash.near_links(table, 3, tile), "a", "b")
    got = dict(zip(range(len(prints)), range(len(prints)))) | {r["node"]: r["component"] for r in found.collect()}
    assert got == groups_by_hand(prints, list(range(len(prints))), 3)


def test_fingerprint_of_few_words():
    import xxhash

    assert simhash.fingerprint(b" \n ") == 0
    assert simhash.fingerprint(b"One  TWO") == xxhash.xxh64_intdigest(b"one two", 42)


def test_odd_documents(odd_docs, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[2] == 1 and groups[6] == groups[7] == groups[5] == 5 and groups[4] == 4
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and None in ids and {1, 4, 5}.issubset(ids) and not {2, 6, 7} & set(ids)
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_each_group_keeps_one_row_whatever_the_ids(spark):
    shared, other, third, fourth = (prose(seed, 200) for seed in (21, 22, 23, 24))
    docs = spark.createDataFrame([
        (2, shared), (5, shared), (5, other), (5, other), (6, shared),
        # One id for two texts, the second of which another id leads.
        (9, third), (9, fourth), (8, fourth),
        (None, shared), (None, "Few words."), (None, "Few words."), (None, "few  WORDS."),
    ], "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_per_group(docs).collect()]
    assert {r for r in kept if r[0] is not None} == {(2, shared), (5, other), (9, third), (8, fourth)}
    assert len(kept) == 5 and [r[1].lower().split() for r in kept if r[0] is None] == [["few", "words."]]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(chain, "a", "b").collect()}
    assert got == {i: 1 for i in range(1, 201)} | {500: 500, 501: 500}
