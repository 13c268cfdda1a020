import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import bpe
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return bpe.ChunkEncoder(bpe.read_vocabulary())


def same(encoder, reference, text: str) -> None:
    ids = encoder.encode(text.encode())
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
    assert encoder.decode(ids).decode() == text


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", " ", "　", "it's", "don't", "Ünïcode", "日本語", "a", "12", "...", "<|endoftext|>",
                                 "<|endo", "words", "🙂", "\t", "x y z"]), max_size=60), st.integers(1, 40))
def test_parts_put_together_are_the_whole_encoding(encoder, reference, pieces, times):
    same(encoder, reference, "".join(pieces) * times)


def test_long_texts(encoder, reference):
    for text in (prose(3, 20000), "ab" * 30000, " " * 5000 + "x", "日本語 " * 4000, "Привет, мир. " * 3000):
        same(encoder, reference, text)


@pytest.mark.parametrize("blank", [" ", "\n", "\t", " \n", "\u3000"])
def test_long_runs_of_white_space(encoder, reference, blank):
    run = blank * 700_001
    same(encoder, reference, run)
    same(encoder, reference, f"one{run}two{run}<|endoftext|>{run}! {run}")


def test_joins_are_right_wherever_texts_are_cut(encoder, reference, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 8)
    for seed in range(20):
        same(bpe.ChunkEncoder(bpe.read_vocabulary()), reference, prose(seed, 80) + " don't\u00a0 Это\u2003так  日本 語<|endoftext|> \n\n x" * 5)


def test_shared_passages_fall_into_the_same_chunks():
    passage = prose(9, 3000).encode()
    a, b = (set(bpe.chunks(start + passage)) for start in (b"One start. ", b"Quite another beginning, "))
    assert len(a & b) > 0.8 * len(a)


def test_odd_documents(odd_docs, no_docs):
    encoded = bpe.encode_documents(odd_docs)
    rows = encoded.collect()
    assert len(rows) == odd_docs.count() and "text" not in encoded.columns
    assert all(r["n_tokens"] == len(r["ids"]) for r in rows)
    assert {r["doc_id"]: r["n_tokens"] for r in rows}[5] == 0
    back = bpe.decode_documents(encoded.select("doc_id", "ids"))
    want = odd_docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    assert back.exceptAll(want).count() == 0 and back.count() == want.count()
    assert bpe.encode_documents(no_docs).count() == 0
