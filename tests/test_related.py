"""Related pages and distances equal plain computations over all pairs, hubs and huge lists included."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from conftest import rows
from quarry.operators import movies
from quarry.operators.related import distances, related_pages


def expected_related(edges: list[tuple], k: int) -> list[tuple]:
    linkers = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            linkers[dst].add(src)
    out = []
    for page, own in linkers.items():
        found = [(-len(own & others) / len(own | others), other, len(own & others))
                 for other, others in linkers.items() if other != page and own & others]
        out += [(page, rank, other, common, -order) for rank, (order, other, common) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_related_pages_equal_comparing_all_pairs(spark, seed):
    pick = random.Random(seed)
    pages = [f"p{i:02d}" for i in range(60)]
    edges = [(pick.choice(pages), pick.choice(pages)) for _ in range(150)]
    edges += [(p, "p00") for p in pages if pick.random() < 0.7]  # a hub
    edges += [(lst, p) for lst in ("list1", "list2") for p in pages if pick.random() < 0.8]  # two huge lists
    edges += [(f"s{i}", p) for i in range(3) for p in ("same1", "same2", "same3", "same4", "same5", "same6")]
    edges += [("only", "alone"), ("self", "self")] + edges[:20]
    frame = spark.createDataFrame(edges, "src string, dst string")
    for k, block_rows in ((4, 7), (10, 2000)):
        assert rows(related_pages(frame, k, block_rows=block_rows)) == expected_related(edges, k)


def test_no_links_have_no_related_pages(spark):
    assert rows(related_pages(spark.createDataFrame([], "src string, dst string"))) == []


def test_distances_follow_chains_without_a_limit(spark):
    # Made-up chain of groups, one large group, and members whom no chain reaches.
    members = [(f"m{i}", f"g{j}") for i in range(25) for j in (i, i + 1)]
    members += [("m3", "party")] + [(f"x{i}", "party") for i in range(50)] + [("far", "island"), ("off", "island")]
    found = dict(rows(distances(spark.createDataFrame(members + members[:9], "member string, group string"), "m0")))
    assert found == ({f"m{i}": i for i in range(25)} | {f"x{i}": 4 for i in range(50)} | {"far": None, "off": None})


def test_costar_distance_tells_movies_apart(spark):
    schema = "star string, title string, year int, num string, type string"
    movie, other = "THEATRICAL_MOVIE", "TV_MOVIE"
    credits = [("Ana", "A", 1, None, movie), ("Ana", "B", 1, None, movie), ("Eva", "A", 1, None, movie),
               ("Eva", "C", -1, "I", movie), ("Ida", "C", -1, "I", movie), ("Leo", "A", 1, "I", movie),
               ("Leo", "A", 2, None, movie), ("Max", "A", 1, None, other), ("Ida", "C", -1, "I", movie)]
    # Ana, Eva and Leo have two movies each; the first by name is the centre.
    assert rows(movies.costar_distance(spark.createDataFrame(credits, schema))) == [
        ("Ana", 0), ("Eva", 1), ("Ida", 2), ("Leo", None)]
    assert rows(movies.costar_distance(spark.createDataFrame([], schema))) == []


def test_related_pages_compares_numbers_instead_of_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quarry.session.work_dir", lambda _: str(tmp_path))
    monkeypatch.setattr("quarry.session.RunFolder.delete", lambda *_: None)
    edges = [("list", "b"), ("list", "a"), ("list", "c")]
    assert rows(related_pages(spark.createDataFrame(edges, "src string, dst string"), 1)) == expected_related(edges, 1)
    run = next((tmp_path / "out/related_pages").iterdir())
    for name in ("links", "members", "sets", "single"):
        stored = spark.read.parquet(str(run / name))
        assert "string" not in dict(stored.dtypes).values(), name
