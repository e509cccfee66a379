"""The audit equals running all orders of the filters on plain lists, whatever order documents arrive in."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from conftest import rows
from quarry.llm.filter_audit import count_failures, order_report
from quarry.streaming.feed import read_records

SCHEMA = "doc_id long, text string, source string, failed string"


def failures(text: str, is_copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    judged = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search("[#$%&*|]", text), "E": is_copy}
    return "".join(f for f, failed in judged.items() if failed)


def expected_report(docs: list[tuple], labels: dict) -> list[tuple]:
    first, parts, out = {}, defaultdict(list), []
    for doc_id, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", 1 << 70), doc_id)
    for doc_id, text, source, _ in docs:
        good, toxic = labels.get(doc_id, (0, 0))
        parts[source or ""].append((failures(text or "", first[text or ""] < doc_id), good == 1, toxic == 1))
    for part, members in parts.items():
        lines, removals = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                removed = [m for m in left if name in m[0]]
                gone = [m for m in members if name in m[0] and m not in left]
                left = [m for m in left if name not in m[0]]
                lines.append((part, order, step, len(left), len(removed), len(gone), sum(m[0] == name for m in members),
                              sum(m[1] for m in removed), sum(m[2] for m in removed)))
                removals[name] += len(removed)
        out += [(*line, removals[line[1][line[2] - 1]]) for line in lines]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def documents():
    """Made-up documents, many of them copies, in an order in which smaller ids often come later."""
    pick = random.Random(5)
    words = ["one", "two", "three", "Four", "FIVE", "six#", "siete", "ocho", "é", *(f"w{i}" for i in range(60))]
    texts = [" ".join(pick.choices(words, k=pick.choice((3, 60, 80)))) for _ in range(12)]
    texts += [None, "", "\n", "long " * 30_000]
    docs = [(i, pick.choice(texts), pick.choice(("web", "books", "", None)), "x") for i in range(300)]
    pick.shuffle(docs)
    return docs


def test_report_holds_for_any_arrival_order_and_restarts(spark, tmp_path, documents):
    labels = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, 300, 2)}
    marks = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in labels.items()],
                                  "doc_id long, quality int, toxic int")
    source, out = str(tmp_path / "docs"), str(tmp_path / "out")

    def run():
        stream = read_records(spark, source, schema=spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
        return rows(order_report(count_failures(stream, marks, out, texts=1000)))

    for at in range(0, 300, 100):
        for k in (at, at + 50):
            spark.createDataFrame(documents[k:k + 50], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        assert run() == expected_report(documents[:at + 100], labels)
    assert run() == expected_report(documents, labels), "a run without new files changed the counters"


def test_rows_without_an_id_are_copies_and_repeated_rows_count(spark, tmp_path):
    # Made-up rows: one text under no id, and twice under the same id.
    docs = spark.createDataFrame([(None, "a", "s", None), (4, "a", "s", None), (4, "a", "s", None)], SCHEMA)
    docs.coalesce(1).write.parquet(str(tmp_path / "docs"))
    labels = spark.createDataFrame([(4, 1, None), (4, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    stream = read_records(spark, str(tmp_path / "docs"), schema=docs.schema)
    assert rows(count_failures(stream, labels, str(tmp_path / "out"))) == [
        ("s", 1, True, False, 1), ("s", 17, False, False, 1), ("s", 17, True, False, 1)]


def test_no_documents_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    docs.write.parquet(str(tmp_path / "docs"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    stream = read_records(spark, str(tmp_path / "docs"), schema=docs.schema)
    assert rows(order_report(count_failures(stream, labels, str(tmp_path / "out")))) == []
