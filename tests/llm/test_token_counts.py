"""Greedy token counts against cutting words piece by piece."""

from __future__ import annotations

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.packing import byte_bpe
from tidemark.llm.token_counts import PieceCounter, document_tokens, token_count


def count_by_hand(word: bytes, pieces: set[bytes]) -> int:
    longest, count = max(map(len, pieces)), 0
    while word:
        length = next(n for n in range(min(longest, len(word)), 0, -1) if word[:n] in pieces)
        word, count = word[length:], count + 1
    return count


@given(st.sets(st.text("abc", min_size=2, max_size=6), max_size=12), st.lists(st.text("abc", max_size=20), max_size=8))
def test_random_vocabularies(pieces, words):
    known = {p.encode() for p in pieces} | {b"a", b"b", b"c"}
    counter = PieceCounter(sorted(known))
    assert [counter.count(w.encode()) for w in words] == [count_by_hand(w.encode(), known) for w in words]


def test_a_byte_without_a_piece_is_an_error():
    with pytest.raises(ValueError):
        PieceCounter([b"a"]).count(b"ab")


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_documents(spark, sf_small, folder):
    pieces = set(byte_bpe(f"{folder}/byte_bpe_50k.json").token_byte_values())
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(60).collect()
    got = {r.doc_id: r.tokens for r in document_tokens(spark, sf_small).collect()}
    for r in docs:
        assert got[r.doc_id] == sum(count_by_hand(b" " + w, pieces) for w in (r.text or "").encode().split())


def test_odd_rows(spark, folder):
    rows = [(None,), ("",), (" \n ",), ("a",), ("a",), ("x" * 3_000_000,)]
    docs = spark.createDataFrame(rows, "text string")
    got = [r[0] for r in docs.select(token_count(docs.text, f"{folder}/byte_bpe_50k.json")).collect()]
    assert got[:5] == [0, 0, 0, 1, 1] and got[5] > 100_000
