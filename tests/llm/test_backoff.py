"""The scores equal those of a plain dictionary model, and beat single words on held-out text."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import backoff


def tokens(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "END OF TEXT"]


def brute(texts: dict) -> dict:
    out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    words, arcs, states = Counter(), Counter(), Counter()
    for i, text in texts.items():
        if not out[i]:
            t = tokens(text)
            words.update(t)
            arcs.update(zip(["START", *t], t))
            states.update(["START", *t][:-1])
    total = sum(words.values())
    used = Counter()
    for (state, _), c in arcs.items():
        used[state] += c - 0.75
    scores = {}
    for i, text in texts.items():
        base = score = 0.0
        t = tokens(text)
        for state, word in zip(["START", *t], t):
            p = (words[word] + 0.1) / (total + 0.1 * (len(words) + 1))
            base += math.log10(p)
            rest = 1 - used[state] / states[state] if states[state] else 1.0
            score += math.log10((max(0, arcs[state, word] - 0.75) / states[state] if states[state] else 0) + rest * p)
        scores[i] = (out[i], len(t), sum(words[w] > 0 for w in t), total, base, score)
    return scores


@pytest.mark.parametrize("block_bytes", [16 << 20, 4000])
def test_equals_plain_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", block_bytes)
    draw, texts = random.Random(2), {}
    for i in range(200):
        word = draw.randrange(50)
        text = []
        for _ in range(draw.randrange(1, 80)):
            word = (word * 7 + draw.choice([1, 1, 1, 2, draw.randrange(50)])) % 50
            text.append(f"W{word}" if draw.random() < 0.3 else f"w{word}")
        texts[i] = draw.choice([" ", "\n"]).join(text)
    texts |= {1000: None, 1001: "", 1002: "é É new"}
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, block int")
    found = {r[0]: tuple(r[1:]) for r in backoff.score_documents(frame).collect()}
    want = brute(texts)
    assert found.keys() == want.keys()
    for i, row in want.items():
        assert found[i][:4] == row[:4] and found[i][4:] == pytest.approx(row[4:], rel=1e-5)
    held = [r for r in found.values() if r[0]]
    assert sum(r[5] for r in held) > sum(r[4] for r in held)


def test_empty_table(spark):
    assert backoff.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
