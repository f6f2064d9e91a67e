"""The corpus pipeline: what each stage keeps."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tidemark.llm.corpus import read_corpus, stored


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_follow_each_other(spark, sf_small):
    docs = read_corpus(spark, sf_small, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_small), "pipeline-test")
        assert docs.columns == columns, name
        counts.append(docs.count())
    known, exact, near = counts[1:4]
    assert known == counts[0] and exact < known and near <= exact
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.where("piece = 0").count() == counts[-1]
