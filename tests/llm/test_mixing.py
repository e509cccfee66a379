"""Sources meet their targets to the word, and no word is taken too often."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import mixing

SCHEMA = "doc_id long, source string, text string, block int"


def docs(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 7 % 4}", " ".join(f"d{i}w{k}" for k in range(i * 37 % 700)), 0)
            for i in range(150)]
    return spark.createDataFrame([*rows, (500, "empty", None, 0), (501, "s1", " ", 0), (3, "s3", "again", 0)], SCHEMA)


def test_targets_are_met(spark):
    table = docs(spark)
    mixed = mixing.mix_sources(table, shard_slots=16)
    per_doc = mixed.groupBy("doc_id", "copy", "source", "start", "size", "source_size", "target").agg(
        F.sum("taken").alias("taken")).collect()
    assert len(per_doc) == table.count()
    assert all(r["taken"] <= 2 * r["size"] for r in per_doc)
    sources = sorted({r["source"] for r in per_doc}, key=lambda s: (s is None, s or ""))
    sizes = [sum(r["size"] for r in per_doc if r["source"] == s) for s in sources]
    for s, target in zip(sources, mixing.share_out(sizes), strict=True):
        own = [r for r in per_doc if r["source"] == s]
        assert {r["target"] for r in own} == {target}
        assert sum(r["taken"] for r in own) == int(target)
    assert mixed.exceptAll(mixing.mix_sources(table, shard_slots=16)).count() == 0


def test_mixed_texts_hold_the_words_taken(spark):
    table = docs(spark)
    out = mixing.mixed_documents(table)
    assert out.columns == table.columns
    words = [w for r in out.collect() for w in r["text"].split()]
    assert len(words) == mixing.mix_sources(table).agg(F.sum("taken")).first()[0]
    assert max(words.count(w) for w in set(words[:200])) <= 2


def test_shards_place_every_slot_once():
    slots, per_shard = np.array([1000, 37, 0, 411, 5]), 64
    shards = [mixing.draw_shard(i, slots, per_shard, 7) for i in range(-(-int(slots.sum()) // per_shard))]
    assert [int(n.sum()) for _, n in shards] == [64] * 22 + [45]
    reached = np.zeros(5, int)
    for first, n in shards:
        assert (first == reached).all()
        reached += n
    assert (reached == slots).all()
    assert len({tuple(n) for _, n in shards}) > 15  # each shard has a draw of its own


def test_clashing_names(spark):
    table = docs(spark).withColumnsRenamed({"block": "taken_id"}).withColumn("taken_row", F.lit("mine"))
    assert {r["taken_row"] for r in mixing.mixed_documents(table).collect()} == {"mine"}


def test_shares_and_permutations():
    assert mixing.share_out([100, 100, 100]) == [200.0, 500 / 3 * 1.0, 250 / 3]
    assert mixing.share_out([0, 0]) == [0.0, 0.0] and mixing.share_out([]) == []
    for n in (1, 2, 3, 100, 1025):
        got = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 9, np.uint64))
        assert sorted(got.tolist()) == list(range(n))


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
