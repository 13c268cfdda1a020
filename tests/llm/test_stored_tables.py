"""Results over the stored tables equal those of plain, one-row-at-a-time versions."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tessera.llm import bpe, decontamination, mixing, personal_data, phrases, quality_classifier, quality_rules, simhash, topk
from tests.llm import test_decontamination, test_phrases

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["tables_small", "tables_odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    """Text (null: None) by document."""
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def by_document(result, *columns):
    rows = result.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_nearest_vectors(spark, folder):
    ids, vectors = [], []
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"]):
            ids.append(r["vec_id"])
            vectors.append(np.floor(64 * np.array(r["embedding"], dtype=np.float64)))
    scores, want = np.array(vectors) @ np.array(vectors).T, set()
    for q, query in enumerate(ids):
        if query % 20 == 0:
            best = sorted((-int(s), i) for s, i in zip(scores[q], ids) if i != query)[:20]
            want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = topk.embedding_neighbours(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(re.sub("[^0-9]", "", t)) <= 19 and passes_luhn(re.sub("[^0-9]", "", t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(re.sub("[^0-9]", "", t)) <= 15),
}


def test_personal_data(spark, folder, texts):
    want = {}
    for doc, text in texts.items():
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, valid)) in enumerate(PERSONAL.items())
                 for m in re.finditer(pattern, text or "") if valid(m[0])]
        counts = Counter(kind for _, _, kind, _ in spans)
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        want[doc] = (*(counts[kind] for kind in PERSONAL), sha(",".join(listed))), set(listed)
    result = personal_data.document_personal_data(spark, folder)
    assert by_document(result, *(f"n_{kind}" for kind in PERSONAL), "base_sha256") == {d: w[0] for d, w in want.items()}
    for doc, (spans,) in by_document(result, "spans").items():
        assert want[doc][1] <= set(spans.split(","))
    assert any(w[1] for w in want.values())


def test_fingerprints_and_groups(spark, folder, texts):
    prints = {}
    for doc, text in texts.items():
        words = WORD.findall(lower(text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], dtype=np.uint64)
        prints[doc] = sum(1 << b for b in range(64) if 2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) > len(shingles))
    group, docs = {d: d for d in prints}, sorted(prints)
    values = np.array([prints[d] for d in docs], dtype=np.uint64)
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= 3) for v in values]
    changed = True
    while changed:
        changed = False
        for doc, others in zip(docs, near):
            least = min(group[docs[i]] for i in others)
            changed, group[doc] = changed or least < group[doc], least
    got = by_document(simhash.document_groups(spark, folder), "fingerprint", "component_id")
    assert got == {d: (f"{prints[d]:016x}", group[d]) for d in docs} and len(set(group.values())) < len(docs)


def test_quality_measures(spark, folder, texts):
    want = {}
    for doc, text in texts.items():
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[doc] = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
    result = quality_rules.document_rules(spark, folder)
    assert by_document(result, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert result.where("base_failed AND kept").count() == 0 and result.where("kept").count() > 0


def test_token_ids_and_decoded_texts(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    want = {}
    for doc, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc] = len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))
    assert by_document(bpe.document_encodings(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_shares_of_sources(spark, folder, texts):
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()}
    sizes, totals = {d: len(WORD.findall(t or "")) for d, t in texts.items()}, Counter()
    for doc, size in sizes.items():
        totals[source[doc]] += size
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
    targets, open_sources = {}, set(totals)
    while open_sources:
        left = sum(totals.values()) - sum(targets.values())
        share = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if weights[s] * share > 3 * totals[s]}
        targets |= {s: 3.0 * totals[s] for s in above} or {s: weights[s] * share for s in open_sources}
        open_sources = above and open_sources - above
    result = mixing.document_mix(spark, folder)
    got, taken = by_document(result, "size", "source_size", "target", "taken"), Counter()
    assert set(got) == set(texts) and got == by_document(mixing.document_mix(spark, folder), "size", "source_size", "target", "taken")
    for doc, (size, source_size, target, words) in got.items():
        assert (size, source_size) == (sizes[doc], totals[source[doc]]) and target == pytest.approx(targets[source[doc]])
        assert words <= 3 * size and (words % size == 0 if size else words == 0)
        taken[source[doc]] += words
    largest = {s: max(sizes[d] for d in sizes if source[d] == s) for s in totals}
    assert all(abs(taken[s] - targets[s]) <= max(0.05 * targets[s], largest[s]) for s in totals)


def test_quality_scores(spark, folder, texts):
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = by_document(quality_classifier.document_quality(spark, folder), "held_out", "score", "predicted")
    assert set(got) == set(texts)
    for doc, (held_out, score, predicted) in got.items():
        assert held_out == (zlib.crc32(str(doc).encode()) % 3 == 1) and 0 <= score <= 1 and predicted == int(score >= 0.5)
    good, poor = ([got[d][1] for d, q in quality.items() if q == label and d in got and got[d][0]] for label in (1, 0))
    ahead = [(g > p) + (g == p) / 2 for g in good for p in poor]
    assert sum(ahead) > 0.9 * len(ahead)


def test_passages_of_a_benchmark(spark, folder, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    want = {}
    for doc, text in texts.items():
        n_words, hit, found = test_decontamination.by_hand(text, items, 10)
        want[doc] = n_words, len(hit), len(found), sha(",".join(found)), bool(hit)
    result = decontamination.document_contamination(spark, folder)
    assert by_document(result, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_collocations(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()
    got = phrases.document_collocations(spark, folder).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, got)) == sorted(test_phrases.by_hand(rows, 2000, 100)) and got
