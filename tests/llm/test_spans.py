"""Repeated passages go from all documents but the first; everything else stays."""

from __future__ import annotations

from quarry.llm import spans


def sentence(tag: str, n: int = 10) -> str:
    return " ".join(f"{tag}{i}" for i in range(n)) + "."


def test_only_later_copies_go(spark):
    passage = " ".join(sentence(t) for t in "pqrstu")
    texts = {
        1: f"{sentence('a')} {passage} {sentence('b')}", 2: f"{sentence('c')}\n{passage}\n{sentence('d')}",
        3: passage, 4: f"{sentence('e')} {sentence('p')} {sentence('f')}", 5: "", 6: None, 7: "a. b. c.", 8: "a. b. c.",
        9: sentence("long", 60), 10: f"Other. {sentence('long', 60)}",
    }
    rows = [(i, t, "extra", -1) for i, t in texts.items()]
    out = spans.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string, run string, n_chars int"))
    assert out.columns == ["doc_id", "text", "run", "n_chars", "removed_sentences"]
    got = {r["doc_id"]: (r["text"], r["removed_sentences"]) for r in out.collect()}
    want = {i: (t, 0) for i, t in texts.items()}
    want |= {2: (f"{sentence('c')}\n{sentence('d')}", 6), 3: ("", 6), 10: ("Other. ", 1)}
    assert got == want


def test_short_sentence_behind_a_long_one_goes_too(spark):
    passage = f"{sentence('long', 60)} {sentence('tail', 40)}"
    rows = [(1, f"{passage} {sentence('a')}", 1, 2), (2, f"{passage} {sentence('b')}", 1, 2), (3, sentence("long", 60), 1, 2)]
    out = spans.remove_repeated_passages(  # with names that the operator might use itself
        spark.createDataFrame(rows, "doc_id long, text string, repeated_id int, repeated_runs int"))
    assert sorted(tuple(r) for r in out.collect()) == [
        (*rows[0], 0), (2, sentence("b"), 1, 2, 2), (3, "", 1, 2, 1)]


def test_repeat_within_one_document_and_repeated_rows(spark):
    passage = " ".join(sentence(t) for t in "xyz")
    rows = [(1, f"{passage} {passage}"), (2, f"{sentence('k')} {sentence('l')} {sentence('m')}")] + [
        (2, f"{sentence('k')} {sentence('l')} {sentence('m')}")]
    got = sorted(tuple(r) for r in spans.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, passage + " ", 3), (*rows[1], 0), (*rows[2], 0)]


def test_empty_table(spark):
    assert spans.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
