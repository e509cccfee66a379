"""Jobs that keep a table can run again, and searches can use what an earlier run stored."""

from __future__ import annotations

from conftest import rows

from quarry.operators import movies
from quarry.plans import links, tweets


def test_articles_merge_into_the_stored_table(spark, sf001, tmp_path):
    out = str(tmp_path / "articles")
    before = {r["url"]: r for r in links.article_upsert(spark, sf001, out=out).collect()}
    url = min(before)
    # Made-up update: one known page with a newer line, and one new page.
    lines = [(10**9, f"{url}\tNew title\tnew text"), (10**9 + 1, "http://es.wiki.example/wiki/Nueva\tNueva")]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(str(tmp_path / "more/article_lines.parquet"))
    after = {r["url"]: r for r in links.article_upsert(spark, str(tmp_path / "more"), out=out).collect()}
    assert after.keys() == before.keys() | {"http://es.wiki.example/wiki/Nueva"}
    assert after[url]["title"] == "New title"


def test_publishing_again_adds_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "topic")
    first = rows(tweets.tweet_event_records(spark, sf001, out=out))
    assert rows(tweets.tweet_event_records(spark, sf001, out=out)) == first
    offsets = [r["offset"] for r in spark.read.parquet(f"{out}/topic").select("offset").collect()]
    assert sorted(offsets) == list(range(len(first)))


def test_search_uses_a_stored_index(spark, sf001, tmp_path, monkeypatch):
    index = str(tmp_path / "index")
    links.build_index(spark, sf001, index)
    fresh = rows(links.search(spark, sf001))
    monkeypatch.setattr(links, "build_index", None)
    assert rows(links.search(spark, "no such folder", index=index)) == fresh


def test_stars_of_a_movie_of_unknown_year_meet(spark):
    schema = "star string, title string, year int, num string, type string"
    credits = [(s, "Obra", None, None, "THEATRICAL_MOVIE") for s in ("Ana", "Eva")]
    assert rows(movies.costar_count(spark.createDataFrame(credits, schema))) == [("Ana", "Eva", 1)]


def test_large_cast_is_cut_into_blocks(spark):
    schema = "star string, title string, year int, num string, type string"
    frame = spark.createDataFrame([(f"s{i:03d}", "Obra", 2000, None, "THEATRICAL_MOVIE") for i in range(200)], schema)
    assert movies.costar_count(frame, block_rows=20).count() == 200 * 199 // 2
    pairs = movies._star_pairs(frame, False, 20).groupBy("a._own", "a._other").count().collect()
    assert len(pairs) == 100 and max(r["count"] for r in pairs) <= 40 * 40
