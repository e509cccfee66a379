"""Text statistics agree with a plain count, and outliers of a group are rejected."""

from __future__ import annotations

import random
import re
from collections import Counter

from quarry.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered.update(range(i, i + 5))
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 10 or 100 * len(covered) > 20 * n)


def test_statistics_and_outliers(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefghijé") for _ in range(draw.randrange(2, 9)))
    texts = {i: " ".join(word() for _ in range(draw.randrange(20, 200))) for i in range(200)}
    texts |= {300: " ".join(word() + "***" for _ in range(150))}  # made-up junk among clean prose
    clean = set(texts) - {300}
    texts |= {400: None, 401: "", 402: "a\n\na\n b\nb\n b\r\n b\r", 403: "a b c d e f " * 4, 404: "é\n" * 12, 405: "x\n#"}
    rows = [(i, t, "en", None if i % 2 else "s", 1) for i, t in texts.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    found = {r["doc_id"]: r for r in quality.judge_documents(frame).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        r = found[i]
        assert plain(text) == (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"],
                               r["base_failed"]), i
    assert {i for i, r in found.items() if r["kept"]} == clean


def test_small_groups_are_judged_too(spark):
    draw = random.Random(2)
    word = lambda n=0: "".join(draw.choice("abcdefghij") for _ in range(n or draw.randrange(2, 9)))
    prose = lambda: " ".join(word() for _ in range(150))
    rows = [(i, prose(), "en", f"s{i % 40}") for i in range(120)]
    rows += [(200 + i, " ".join(word(18) for _ in range(150)), "xx", f"s{i}") for i in range(20)]  # long words throughout
    junk = {300: ("en", "s1"), 301: ("en", "alone"), 302: ("yy", "alone")}
    # Made-up junk: symbols behind every word.
    rows += [(i, " ".join(word() + "***" for _ in range(150)), *where) for i, where in junk.items()]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = {r["doc_id"]: r for r in found.collect()}
    assert all(r["distance"] is not None for r in found.values())
    assert {i for i, r in found.items() if not r["kept"]} == set(junk)


def test_null_groups_and_empty_table(spark):
    schema = "doc_id long, text string, lang string, source string"
    assert quality.judge_documents(spark.createDataFrame([], schema)).count() == 0
    row = quality.judge_documents(spark.createDataFrame([(None, "a b c d e f g h i j k", None, None)], schema)).first()
    assert row["kept"] and row["n_words"] == 11
