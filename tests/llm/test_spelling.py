"""Spelling variants equal a comparison of all pairs of words, letter by letter."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from conftest import rows
from quarry.llm.spelling import group_variants, letter_runs, near_words


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_groups(words: list[str | None]) -> list[tuple]:
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def words():
    """Made-up words of few letters, so that many lie one edit apart; some are long, accented or not Latin."""
    pick = random.Random(3)
    made = ["".join(pick.choices("abcé", k=pick.randint(4, 7))) for _ in range(250)]
    made += ["x" * 5000, "x" * 5001, "漢字漢字漢", "漢字漢字漢字", "😀abcd", "abcd😀"]
    return [w for w in made for _ in range(pick.choice((1, 3, 6, 12, 30)))] + [None, "", "abcd"] * 3


def test_variants_equal_a_comparison_of_all_pairs(spark, words):
    table = spark.createDataFrame([(w, 1, 2) for w in words], "word string, n int, near int")  # clashing names
    found = rows(group_variants(table))
    assert found == expected_groups(words)
    assert any(r[1] and r[1] != r[2] for r in found), "no chain of forms"


def test_cut_blocks_give_the_same_pairs(spark, words):
    counts = spark.createDataFrame([(w, n) for w, n in Counter(words).items() if w], "word string, n long")
    assert rows(near_words(counts, block_words=7)) == rows(near_words(counts))


def test_runs_of_letters_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Él corrió, DON'T x1y", "w"), (None, "Ab", None), (2, None, None), (3, "", None)],
                                 "doc_id int, text string, word string")
    assert rows(letter_runs(docs)) == sorted(
        [(1, w) for w in ("Él", "corrió", "don", "t", "x", "y")] + [(None, "ab")], key=repr)
    assert rows(group_variants(letter_runs(docs.limit(0)))) == []
