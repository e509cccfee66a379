"""Near-duplicate components agree with a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from quarry.llm import near


def shingles(text: str | None) -> set:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts: dict) -> dict:
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def test_equals_all_pairs(spark):
    draw = random.Random(4)
    word = lambda: "w" + str(draw.randrange(4000))
    texts, common = {}, [word() for _ in range(25)]
    for group in range(60):
        base = [word() for _ in range(draw.choice([3, 8, 60, 200]))] + (common if group % 3 == 0 else [])
        for _ in range(draw.choice([1, 2, 3, 40 if group < 4 else 2])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = word()
            texts[draw.randrange(10**9)] = " ".join(copy).replace("w1", "W1" if draw.random() < 0.5 else "w1")
    texts |= {-1: None, -2: "", -3: " \n", -4: "one", -5: "ONE", -6: "é É", -7: "é é", -8: "a b c d e", -9: "A b  c\td e"}
    rows = [(i, t, "x") for i, t in texts.items()]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, sketch string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == brute(texts)


def test_copies_of_a_template_among_many_pages_that_hold_it(spark):
    draw = random.Random(6)
    rows, templates = [], 12
    for t in range(templates):
        template = [f"t{t}x{k}" for k in range(24)]
        rows += [(t, " ".join(template)), (100 + t, " ".join([*template[:-1], "changed"]))]
        for page in range(2500):
            own = [f"p{t}x{page}x{k}" for k in range(draw.randrange(30, 61))]
            rows.append((1000 + len(rows), " ".join(template + own)))
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r["component_id"] for r in found.filter("component_id < 1000").collect()}
    assert found == {i: i % 100 for t in range(templates) for i in (t, 100 + t)}


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in found) == [(0, False), (1, True), (1, True), (2, False)]
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(near, "GROUP_SHINGLES", 300)
    rows = [(i, " ".join(f"t{k}" for k in range(i, i + 40))) for i in range(30)]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}


def test_documents_turned_away_by_all_hubs_still_meet(spark):
    draw = random.Random(8)
    texts = {}
    for group in range(150):  # each third page holds the same template
        own = [f"g{group}x{k}" for k in range(draw.randrange(8, 90))] + [f"t{k}" for k in range(40)] * (group % 3 == 0)
        texts[2 * group] = " ".join(own)
        texts[2 * group + 1] = " ".join([*own[:-1], "changed"])
    sketches = near._sketches(pa.RecordBatch.from_pydict({"doc_id": list(texts), "text": list(texts.values())}))
    sets = spark.createDataFrame(pa.Table.from_batches(list(sketches)).to_pandas()).withColumnRenamed("doc_id", "doc")
    away = sets.selectExpr("-1L AS hub", "doc", "n_shingles AS n", "0D AS alike")
    groups = {(i, i) for i in texts}
    groups |= {(r["hub"], r["doc"]) for r in near.groups_without_hub(away, sets).collect()}
    hubs = {i: {h for h, d in groups if d == i} for i in texts}
    linked = [i for i in range(0, 300, 2) if brute({i: texts[i], i + 1: texts[i + 1]})[i + 1][1] == i]
    assert len(linked) > 140
    assert all(hubs[i] & hubs[i + 1] for i in linked)


def test_only_documents_that_may_be_linked_are_moved(spark):
    texts = {i: " ".join(f"d{i}x{k}" for k in range(40)) for i in range(200)}
    texts |= {200: texts[0] + " more", 201: texts[1] + " more"}
    sketches = near._sketches(pa.RecordBatch.from_pydict({"doc_id": list(texts), "text": list(texts.values())}))
    sets = spark.createDataFrame(pa.Table.from_batches(list(sketches)).to_pandas()).withColumnRenamed("doc_id", "doc")
    assert {r["doc"] for r in near.shared_keys(sets).collect()} == {0, 1, 200, 201}

    groups = spark.createDataFrame([(h, d, 36) for h, docs in ((0, (0, 200)), (200, (0, 200)), (5, (5,)), (1, (0, 1, 201))) for d in docs],
                                   "hub long, doc long, n long")
    assert {tuple(r) for r in near.different_groups(groups).collect()} == {(0, 1), (1, 1)}
    passed = {r["doc"] for r in near.likely_among(sets.select("doc"), groups).collect()}
    assert passed >= {0, 1, 5, 200, 201} and len(passed) < 50


def test_groups_equal_comparison_of_all_pairs():
    draw = random.Random(9)
    for _ in range(50):
        texts = {}
        for _ in range(6):
            base = [f"w{draw.randrange(30)}" for _ in range(draw.randrange(1, 50))]
            for _ in range(5):
                texts[len(texts)] = " ".join("new" if draw.random() < 0.02 else w for w in base)
        found = near.linked_groups(near.shingle_sets(pa.array(list(texts.values()))))
        assert found.tolist() == [root for _, root, _ in brute(texts).values()]
    assert near.linked_groups([]).tolist() == []
