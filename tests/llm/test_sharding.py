"""Sharding: balance, whole groups, gapless slots, odd rows."""

from __future__ import annotations

import zlib

import numpy as np

from tidemark.llm.sharding import document_shards, place_items, shard


def test_items_go_where_their_sizes_fit():
    rng = np.random.default_rng(0)
    sizes = rng.lognormal(0, 1, (4000, 3))
    placed = place_items(sizes, 8)
    sums = np.stack([sizes[placed == s].sum(axis=0) for s in range(8)])
    assert (abs(sums / sums.mean(axis=0) - 1) < 0.01).all()


def check_slots(rows):
    for _, part in rows.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))


def test_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = document_shards(spark, root).toPandas()
    docs = spark.read.parquet(f"{root}/documents.parquet").toPandas().set_index("doc_id").text.fillna("")
    assert rows.doc_id.is_unique and set(rows.doc_id) == set(docs.index)
    found = rows.set_index("doc_id").loc[docs.index]
    raw = docs.map(str.encode)
    assert (found["size"] == raw.map(len) + 16).all() and (found.text_crc32 == raw.map(zlib.crc32)).all()
    check_slots(rows)
    sums = rows.groupby("shard")["size"].sum()
    assert len(sums) == 40 and sums.max() - sums.min() <= max(0.02 * sums.mean(), rows["size"].max())
    # No group of equal texts here is larger than a shard, so none is split.
    assert (found.groupby(docs).shard.nunique() == 1).all()


def test_equal_texts_stay_together_unless_they_are_many(spark):
    rows = [(i, f"text {i // 3}", "", 0) for i in range(600)] + [(1000 + i, "hot", "", 0) for i in range(300)]
    found = shard(spark.createDataFrame(rows, "doc_id long, text string, size string, shard int"), 4).toPandas()
    check_slots(found)
    assert (found[found.doc_id < 1000].groupby(found.doc_id // 3).shard.nunique() == 1).all()
    assert found.groupby("shard").size().between(200, 250).all() and found[found.doc_id >= 1000].shard.nunique() == 4


def test_odd_rows(spark):
    schema = "doc_id long, text string, same int, item string"
    docs = spark.createDataFrame([(None, None, 1, ""), (1, "", 1, ""), (1, "", 1, ""), (2, "é" * 10, None, None)], schema)
    found = shard(docs, 3).toPandas()
    assert sorted(found["size"]) == [16, 16, 16, 36]
    check_slots(found)
    assert shard(docs.limit(0)).count() == 0
