"""Readers and writers round-trip their data exactly."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import types as T

from conftest import rows
from quarry.sources import files


def test_tsv_round_trip_with_nulls(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("x", T.DoubleType()), T.StructField("y", T.IntegerType())])
    df = spark.createDataFrame([("a b", 1, 0.1, None), (None, 12345678901, 7.7, -1), ("", 0, None, 3)], schema)
    files.write_delimited(df, str(tmp_path / "t"))
    back = files.read_delimited(spark, str(tmp_path / "t"), schema, null_value="null")
    expected = [("a b", 1, 0.1, None), (None, 12345678901, 7.7, -1), ("", 0, None, 3)]
    assert rows(back) == sorted(expected, key=repr)


def test_gzipped_lines_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("uno",), ("dos ñ",), ("",)], "line string")
    files.write_lines(df, str(tmp_path / "g"), gzip=True)
    names = [f for f in os.listdir(tmp_path / "g") if f.endswith(".gz")]
    text = ""
    for name in names:
        with gzip.open(tmp_path / "g" / name, "rt", encoding="utf-8") as fh:
            text += fh.read()
    assert sorted(text.split("\n")[:-1]) == ["", "dos ñ", "uno"]
    back = files.read_lines(spark, str(tmp_path / "g"), with_pos=True)
    assert sorted(r["line"] for r in back.collect()) == ["", "dos ñ", "uno"]


def test_edges_need_two_fields(spark, tmp_path):
    p = tmp_path / "edges.tsv"
    p.write_text("a\tb\nb\tc\textra\nlonely\n", encoding="utf-8")
    assert rows(files.read_edges(spark, str(p), strict=False)) == [("a", "b"), ("b", "c")]
    with pytest.raises(Exception):
        files.read_edges(spark, str(p), strict=True).collect()


def test_split_write_gives_one_sorted_output_per_value(spark, tmp_path):
    df = spark.createDataFrame([("MALE", "b", 2), ("FEMALE", "c", 1), ("MALE", "a", 5)], "g string, s string, n long")
    files.write_split(df, "g", str(tmp_path / "s"), ["n"])
    folder = tmp_path / "s" / "g=MALE"
    male = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        male += (folder / name).read_text(encoding="utf-8").split("\n")[:-1]
    assert male == ["b\t2", "a\t5"]
    assert os.path.isdir(tmp_path / "s" / "g=FEMALE")


def test_publish_reads_back_what_it_wrote(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "a long, b string")
    assert rows(files.publish(df, str(tmp_path / "p"))) == [(1, "x")]


def test_jobs_read_raw_files_like_tables(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from quarry.plans import accidents, corpus, tweets

    triples = spark.read.parquet(f"{sf001}/abstract_triples.parquet").orderBy("line_no").coalesce(1)
    files.write_lines(triples, str(tmp_path / "triples"), col="line", gzip=True)
    from_file = corpus.extract_abstracts(spark, sf001, lines_path=str(tmp_path / "triples"))
    from_table = corpus.extract_abstracts(spark, sf001)
    assert sorted(r["abstract"] for r in from_file.collect()) == sorted(r["abstract"] for r in from_table.collect())

    dump = spark.read.parquet(f"{sf001}/raw_tweets.parquet").orderBy("line_no").coalesce(1)
    files.write_lines(dump, str(tmp_path / "dump"), col="line", gzip=True)
    cols = ["created_at", "user_id", "tweet_id", "text", "lang", "retweets", "favourites", "source"]
    got = tweets.clean_tweets(spark, sf001, dump_path=str(tmp_path / "dump")).select(*cols)
    assert rows(got) == rows(tweets.clean_tweets(spark, sf001).select(*cols))

    acc = spark.read.parquet(f"{sf001}/accidents.parquet")
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in acc.columns])
    files.write_lines(acc.select(line.alias("v")), str(tmp_path / "acc"), col="v")
    from_csv = accidents.accidents_weekday(spark, sf001, csv_path=str(tmp_path / "acc"))
    assert rows(from_csv) == rows(accidents.accidents_weekday(spark, sf001))


def test_numbered_lines_follow_file_order_across_files(spark, tmp_path):
    folder = tmp_path / "many"
    folder.mkdir()
    # Files of different sizes, so the scan's partition order differs from name order.
    (folder / "a.txt").write_text("a1\n", encoding="utf-8")
    (folder / "b.txt").write_text("".join(f"b{i}\n" for i in range(50)), encoding="utf-8")
    (folder / "c.txt").write_text("c1\nc2\n", encoding="utf-8")
    got = [r["line"] for r in files.read_numbered_lines(spark, str(folder)).orderBy("line_no").collect()]
    assert got == ["a1"] + [f"b{i}" for i in range(50)] + ["c1", "c2"]
    assert [r["line_no"] for r in files.read_numbered_lines(spark, str(folder)).orderBy("line_no").collect()] == \
        list(range(53))
