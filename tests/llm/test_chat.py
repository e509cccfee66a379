"""Formatted conversations can be read back exactly, whatever their texts hold. All turns are made up."""

from __future__ import annotations

import hashlib

from quarry.llm import chat

SCHEMA = "extra int, conv_id long, turn int, role string, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_text_survive(spark):
    # Made-up turns; several hold the template's own control strings.
    rows = [
        (1, 1, 0, "user", "hi <|end|> there"), (1, 1, 1, "user", "again<"), (1, 1, 2, "assistant", "a<\\|next|>b"),
        (1, 1, 3, "assistant", None), (1, 1, 4, "assistant", "|> \n<|assistant|>"), (1, 1, 5, "system", ""),
        (1, 2, None, "assistant", "late"), (1, 2, 7, "user", "é😀<<|"), (1, 2, 7, "user", "é😀<<|"),
        (1, 3, 0, None, "\\<\\\\|$1"), (1, None, 0, "assistant", "x" * 50_000), (1, 4, 1, "a|>b", "odd role"),
        (1, 5, 0, "end", "a"), (1, 5, 1, "next", "b"), (1, 5, 2, "\\end", "c"), (1, 5, 3, "ends", "d"), (1, 5, 4, "end", "e"),
    ]
    out = {r["conv_id"]: r for r in chat.read_back(
        chat.format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert set(out) == {1, 2, 3, 4, 5, None}
    for conv, row in out.items():
        turns = sorted((r for r in rows if r[1] == conv), key=lambda r: (r[2] is None, r[2] or 0, r[3] or "", r[4] or ""))
        turns = [(r[3] or "", r[4] or "") for r in turns]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["loss_chars"] == len(loss) and row["loss_sha256"] == digest(loss)
        assert row["turns_sha256"] == digest("".join(f"{a}\n{b}\n" for a, b in turns))


def test_neighbours_of_one_role_share_a_header(spark):
    rows = [(0, 1, 0, "user", "a"), (0, 1, 1, "user", "b"), (0, 1, 2, "assistant", "c")]
    row = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["formatted"] == "<|user|>a<|next|>b<|end|><|assistant|>c<|end|>"
    assert [row["formatted"][s["start"]:s["start"] + s["length"]] for s in row["loss"]] == ["c"]


def test_empty_table(spark):
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
