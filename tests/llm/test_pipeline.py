"""Each stage of the corpus pipeline works on what the one before it kept, and its decisions take effect."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept_id int"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: prose, junk, near copies, and two that share a passage."""
    draw = random.Random(3)

    def sentence(n: int = 12) -> str:
        return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n)) + "."

    made = {i: " ".join(sentence() for _ in range(12)) for i in range(60)}
    passage = " ".join(sentence() for _ in range(6))
    return made | {
        100: "too short", 101: None, 102: made[5] + " More.", 103: f"{sentence()} {passage} {sentence()}",
        104: f"{' '.join(sentence() for _ in range(9))} {passage}"}


def test_stages_in_turn(spark, tmp_path, texts):
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or ""), 0) for i, t in texts.items()], SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "unused").cache()
        left[name] = docs.collect()
        if name != "encoding":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept_id"]
    ids = {name: {r["doc_id"] for r in rows} for name, rows in left.items()}
    assert ids["quality rules"] == set(texts) - {100, 101}
    assert ids["near duplicates"] == ids["repeated passages"] == set(texts) - {100, 101, 102}
    cut = {r["doc_id"]: r["text"] for r in left["repeated passages"]}
    assert {i for i in cut if cut[i] != texts[i]} == {104} and len(cut[104]) < len(texts[104])
    words = sum(len(t.split()) for t in cut.values())
    assert sum(len(r["text"].split()) for r in left["mixing"]) == pytest.approx(1.5 * words, abs=2)
    assert sum(r["n_tokens"] for r in left["encoding"]) == sum(len(r["ids"]) for r in left["encoding"]) > words


def test_whole_run_and_empty_table(spark, tmp_path, texts):
    frame = spark.createDataFrame([(i, t, "en", None, 0, 0) for i, t in texts.items()], SCHEMA)
    for name, rows in (("some", frame), ("none", frame.limit(0))):
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "some")).count() >= 63
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
