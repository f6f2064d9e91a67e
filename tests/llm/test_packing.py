"""Packing: tokens, the plan for lengths, and the sequences that result."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.packing import byte_bpe, pack, packed_documents, plan_packing, token_ids


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def ids_of(tokenizer, texts):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    return [e.ids + [0] for e in found]


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_ids_equal_those_of_the_file(text):
    if "TOKENIZER_DIR" in os.environ:
        path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
        text = f"{text} it's 12  a\n\n<|endoftext|>{text}"
        assert [*byte_bpe(path).encode(text, allowed_special="all"), 0] == ids_of(path, [text])[0]


def optimum(lengths: tuple[int, ...], limit: int) -> int:
    """Fewest bins, by trying every bin for every piece."""
    best = len(lengths)

    def put(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i] and rooms[k] not in rooms[:k]:
                put(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1 :]])
        put(i + 1, [*rooms, limit - lengths[i]])

    put(0, [])
    return best


def test_plans_are_whole_and_nearly_optimal():
    rng, more = random.Random(3), 0
    for _ in range(150):
        limit = rng.choice((10, 20, 50))
        lengths = sorted((rng.randint(1, limit) for _ in range(rng.randint(1, 8))), reverse=True)
        counts = np.bincount(lengths, minlength=limit + 1)
        plan = plan_packing(counts)
        length = np.repeat(np.arange(limit + 1), counts)
        rank = np.concatenate([np.arange(c) for c in counts])
        check(*plan.place(length, rank), length, limit)
        best = optimum(tuple(lengths), limit)
        assert plan.sequences <= best + 1
        more += plan.sequences > best
    assert more <= 3


def check(sequence, offset, length, limit):
    """Sequences are filled from 0 without gaps."""
    order = np.lexsort((offset, sequence))
    ends = (offset + length)[order]
    new = np.r_[True, sequence[order][1:] != sequence[order][:-1]]
    assert (offset[order] == np.where(new, 0, np.r_[0, ends[:-1]])).all() and ends.max() <= limit


def test_large_counts_are_planned_at_once():
    counts = np.random.default_rng(1).integers(0, 10**9, 2049)
    counts[0] = 0
    plan = plan_packing(counts)
    assert len(plan.first) < 100_000
    # No two pieces of over half a sequence fit together.
    least = max((counts * np.arange(2049)).sum() / 2048, counts[1025:].sum())
    assert plan.sequences <= 1.01 * least


def test_documents(spark, sf_small, tokenizer):
    rows = packed_documents(spark, sf_small).toPandas()
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").toPandas()
    ids = dict(zip(docs.doc_id, ids_of(tokenizer, docs.text.fillna("").tolist())))
    for doc, pieces in rows.sort_values("piece").groupby("doc_id"):
        at = 0
        for i, p in enumerate(pieces.itertuples()):
            part = np.array(ids[doc][at : at + p.length], "<u4")
            assert (p.piece, p.start, p.ids_crc32) == (i, at, zlib.crc32(part.tobytes()))
            assert i == 0 or p.length == 2048
            at += p.length
        assert at == len(ids[doc])
    assert set(rows.doc_id) == set(ids)
    check(rows.sequence_id.values, rows.offset.values, rows.length.values, 2048)
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 2048) * 1.01 + 1


def test_very_long_runs_of_blanks(tokenizer):
    text = "a" + " " * 1_000_000 + "b"
    assert token_ids(text, tokenizer).tolist() == ids_of(tokenizer, [text])[0][:-1]


def test_odd_rows(spark, tokenizer):
    schema = "doc_id long, text string, length string, part string"
    docs = spark.createDataFrame([(None, None, "", ""), (2**60 + 1, "", "", ""), (3, "a b", "", None), (3, "a b", "", None), (4, "x " * 50, "", "")], schema)
    rows = pack(docs, tokenizer, 16).toPandas()
    assert sorted(rows.length)[:4] == [1, 1, 3, 3] and (2**60 + 1) in pack(docs.where("doc_id > 9"), tokenizer).toPandas().doc_id.tolist()
    check(rows.sequence_id.values, rows.offset.values, rows.length.values, 16)
    assert pack(docs.limit(0), tokenizer).count() == 0
