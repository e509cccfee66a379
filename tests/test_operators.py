"""Small inputs built here, with answers worked out by hand from the rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import rows
from quarry.functions.dates import weekday
from quarry.functions.text import padded_count_line, words
from quarry.functions.titles import parse_title
from quarry.operators import ingest, movies, ordering
from quarry.operators import text as tx


def lines_df(spark, texts, col="text"):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], f"line_no long, {col} string")


# --- tokens -------------------------------------------------------------------

def test_words_are_lowercased_letter_runs(spark):
    df = spark.createDataFrame([("¡Él comió 2 piñas, l'eau!",)], "t string")
    assert df.select(words("t")).first()[0] == ["él", "comió", "piñas", "l", "eau"]


def test_lowercase_is_per_character(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İzmir",)], "t string")
    assert df.select(words("t")).first()[0] == ["οδοσ", "izmir"]


def test_a_line_without_letters_does_not_lose_the_next_word(spark):
    counts = tx.word_count(lines_df(spark, ["123", "uno dos", None, ""]), "text")
    assert rows(counts) == [("dos", 1), ("uno", 1)]


def test_space_tokens_keep_or_drop_trailing_empties(spark):
    df = lines_df(spark, ["a  A ", "", "   "], "line")
    assert rows(tx.space_word_count(df, "line")) == [("", 2 + 1 + 4), ("A", 1), ("a", 1)]
    assert rows(tx.space_word_count(df, "line", keep_trailing=False)) == [("", 2), ("A", 1), ("a", 1)]


# --- n-gram sequences -----------------------------------------------------------

def test_ngrams_cross_line_breaks(spark):
    seq = tx.corpus_words(lines_df(spark, ["a b", "c", "d"]), "text", "line_no")
    assert rows(tx.sequence_ngrams(seq, 3)) == [(1, "a b c"), (2, "b c d")]


def test_ngram_order_below_one_is_an_error(spark):
    seq = tx.corpus_words(lines_df(spark, ["a b"]), "text", "line_no")
    with pytest.raises(ValueError):
        tx.sequence_ngrams(seq, 0)


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_sequence_ngrams_match_brute_force(spark, n):
    rnd = random.Random(n)
    vocab = ["uno", "dos", "tres", "Ñu", "x"]
    texts = [" ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 4))) for _ in range(60)]
    texts[5] = "123 !!"   # a line with no words
    df = spark.createDataFrame([(i * 7 + 3, t) for i, t in enumerate(texts)], "line_no long, text string")
    seq = tx.corpus_words(df, "text", "line_no", rows_per_bucket=4)
    got = rows(tx.sequence_ngrams(seq, n))
    flat = [w.lower() for t in texts for w in t.split() if w.isalpha()]
    expected = [(i + 1, " ".join(flat[i:i + n])) for i in range(len(flat) - n + 1)]
    assert got == sorted(expected, key=repr)
    assert len(got) == max(len(flat) - n + 1, 0)


def test_ngrams_within_rows_do_not_cross(spark):
    counts = tx.ngram_count_within(lines_df(spark, ["a b", "c d e", "f"]), "text", 2)
    assert rows(counts) == [("a b", 1), ("c d", 1), ("d e", 1)]


# --- ordering -----------------------------------------------------------------

def test_count_runs_keeps_separate_runs(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (5, "b"), (9, "a")], "line_no long, line string")
    runs = ordering.count_runs(df, "line", "line_no", rows_per_bucket=1)
    assert rows(runs) == [(1, "a", 2), (5, "b", 1), (9, "a", 1)]


@pytest.mark.parametrize("per_bucket", [1, 3, 1000])
def test_count_runs_match_brute_force(spark, per_bucket):
    rnd = random.Random(per_bucket)
    vals = [rnd.choice(["a", "a", "b", ""]) for _ in range(80)]
    df = spark.createDataFrame([(i * 3, v) for i, v in enumerate(vals)], "line_no long, line string")
    expected, i = [], 0
    while i < len(vals):
        j = i
        while j < len(vals) and vals[j] == vals[i]:
            j += 1
        expected.append((i * 3, vals[i], j - i))
        i = j
    got = rows(ordering.count_runs(df, "line", "line_no", rows_per_bucket=per_bucket))
    assert got == sorted(expected, key=repr)
    assert sum(c for _, _, c in got) == len(vals)


def test_offsets_are_running_sums_across_buckets(spark):
    df = spark.createDataFrame([(i * 10, i % 3) for i in range(50)], "k long, s long")
    got = rows(ordering.with_offsets(df, "k", "s", rows_per_bucket=4).select("k", "offset"))
    expected, acc = [], 0
    for i in range(50):
        expected.append((i * 10, acc))
        acc += i % 3
    assert got == sorted(expected, key=repr)


def test_positions_are_dense_and_follow_the_order(spark):
    vals = [random.Random(1).choice(["b", "a", "c", "ab", ""]) for _ in range(40)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v string").repartition(5)
    got = ordering.with_position(df, [F.col("v").desc(), F.col("id")]).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 41))
    assert [r["v"] for r in got] == sorted(vals, reverse=True)


def test_positions_restart_within_groups(spark):
    df = spark.createDataFrame([("M", "x", 3), ("M", "y", 5), ("F", "z", 1), ("F", "w", 1)], "g string, s string, n long")
    got = rows(ordering.with_position(df, [F.col("g"), F.col("n").desc(), F.col("s")], within="g"))
    assert got == [("F", "w", 1, 1), ("F", "z", 1, 2), ("M", "x", 3, 2), ("M", "y", 5, 1)]


def test_top_k_ties_go_to_the_smaller_key(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3)], "word string, count long")
    assert rows(tx.top_counts(counts, "word", 2), sort=False) == [(1, "c", 3), (2, "a", 2)]


def test_padded_count_lines(spark):
    df = spark.createDataFrame([("x", 4), ("y", 12345678901)], "w string, c long")
    assert rows(df.select(padded_count_line("c", "w"))) == [("0000000004\tx",), ("12345678901\ty",)]


def test_head_keeps_everything_for_non_positive_k(spark):
    df = lines_df(spark, ["a", "b", "c"])
    assert ordering.head(df, 0, "line_no").count() == 3
    assert [r[0] for r in ordering.head(df, 2, "line_no").collect()] == [0, 1]


# --- ingest -------------------------------------------------------------------

def test_extract_abstracts_unescapes_quotes_only(spark):
    # Made-up triples for this test; several are deliberately malformed.
    df = lines_df(spark, ['<s> <p> "di \\"hola\\" \\n"@es .', '<s> <p> "hello"@en .', "# comment", "",
                          '<s> <p> "sin fin', '<s> <p> <http://x/o> .', '<s> <p> "variante"@es-419 .'], "line")
    assert rows(ingest.extract_abstracts(df)) == [(0, 'di "hola" \\n')]


def _tweet(fields):
    return "\t".join(fields)


def test_geo_rows_drop_on_exactly_five_nulls(spark):
    def line(nulls):
        f = ["x"] * 34
        for i in [28, 29, 31, 32, 33, 1][:nulls]:
            f[i] = "NULL"
        return _tweet(f)

    header = _tweet(["h"] * 34)
    df = lines_df(spark, [header, line(4), line(5), line(6)], "line")
    kept, rejected = ingest.clean_geo(df)
    assert sorted(r["line_no"] for r in kept.collect()) == [0, 1, 3]
    assert rejected.count() == 0


def test_uneven_rows_use_the_first_line_width_and_ignore_trailing_empties(spark):
    # Made-up lines for this test, some deliberately cut short or extended.
    df = spark.createDataFrame([(5, "a\tb\tc"), (6, "a\tb"), (7, "a\tb\tc\t"), (8, "a\tb\tc\td"), (4, "x\ty")],
                               "line_no long, line string")
    kept, rejected = ingest.reject_uneven_rows(df)
    assert sorted(r["line_no"] for r in kept.collect()) == [4, 6]
    assert sorted((r["line_no"], r["fields"], r["expected"]) for r in rejected.collect()) == \
        [(5, 3, 2), (7, 3, 2), (8, 4, 2)]


def test_cleaning_trims_control_characters_and_nulls(spark):
    # A made-up tweet line for this test, with padding and a stray control character.
    fields = ["0", " 2024-01-01 00:00:00\x01", "u", "NULL", "", " hola ", "", "", "", "es", "1", "2", "f", "src"]
    df = lines_df(spark, [_tweet(fields)], "line")
    cleaned, _ = ingest.clean_tweets(df)
    r = cleaned.first()
    assert (r["created_at"], r["tweet_id"], r["text"], r["source"]) == ("2024-01-01 00:00:00", None, "hola", "src")


def test_event_records_need_a_parsable_time(spark):
    # Made-up tweet records for this test, two with unusable times.
    df = lines_df(spark, ["2024-01-07 10:00:00\tu\t42\tsismo", "2023-02-30 10:00:00\tu\t43\tx", "bad\tu\t44"], "value")
    recs = ingest.to_event_records(df, "value")
    assert [(r["key"], str(r["timestamp"])) for r in recs.collect()] == [("42", "2024-01-07 10:00:00")]


def test_keyword_filter_is_case_blind_and_keeps_each_row_once(spark):
    df = lines_df(spark, ["SISMO y temblor", "earthquake", "turismo", None], "value")
    assert [r["value"] for r in ingest.filter_keywords(df).collect()] == ["SISMO y temblor", "earthquake"]


def test_weekday_is_strict(spark):
    df = spark.createDataFrame([("2024-01-07 00:00:00",), ("2024-01-13 23:59:59.000",), ("Start_Time",),
                                ("2023-02-30 10:00:00",), ("2024/01/07 10:00",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(weekday("t")).collect()] == [1, 7, None, None, None, None, None]


# --- titles -------------------------------------------------------------------

@pytest.mark.parametrize("text,expected", [
    ('"Show" (1999) {Pilot (#1.1)}  [Ann]  <2>', ("Show", 1999, None, "TV_SERIES", "Pilot (#1.1)", 2, "Ann")),
    ("Film (1984) Again (2005/II) (TV)  [Bo]", ("Film (1984) Again", 2005, "II", "TV_MOVIE", None, None, "Bo")),
    ("Lost (????/I) (VG)", ("Lost", None, "I", "VIDEO_GAME", None, None, None)),
    ('"Mini" (2001) (mini) {E}', ("Mini", 2001, None, "TV_MINI_SERIES", "E", None, None)),
    ("Home (1990) (V)  <x>  {not tv}", ("Home", 1990, None, "VIDEO_MOVIE", None, None, None)),
    ("  Plain (1950)\t", ("Plain", 1950, None, "THEATRICAL_MOVIE", None, None, None)),
    ("nothing", None),
    ("Open (????", None),
])
def test_title_grammar(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_title("t").alias("p")).first()["p"]
    assert (tuple(got) if got is not None else None) == expected


def test_credit_list_blocks_stars_and_repeated_roles(spark):
    # A made-up credit list for this test, with deliberately malformed blocks.
    header = ["head"] * 3
    body = ["Ann\tFilm (2000)  [Cop]", "\t\t\tFilm (2000)  [Cop]", "\t\t\t\"Show\" (1999) {E1}  [Me]", "",
            "\tNo Star (2001)", "", "Bob\tOther (1990)", "\t\t\tbroken", "",
            "NoTab Film (2002)", "\t\t\tFilm (2003)"]
    df = spark.createDataFrame([(i * 2, t) for i, t in enumerate(header + body)], "line_no long, line string")
    got = [(r["line_no"], r["star"], r["title"], r["type"]) for r in
           movies.parse_credit_list(df, skip=3).orderBy("line_no").collect()]
    assert got == [(6, "Ann", "Film", "THEATRICAL_MOVIE"), (10, "Ann", "Show", "TV_SERIES"),
                   (18, "Bob", "Other", "THEATRICAL_MOVIE")]


def test_rating_list_drops_only_bad_lines(spark):
    # A made-up rating list for this test, with deliberately broken lines.
    def row(votes, score, title):
        return "      " + "0000001222" + " " + f"{votes:>8}" + " " + f"{score:>5}" + " " + title

    lines = ["h1", "h2", row("10001", "7.8", "Film (2000)"), "short", row("abc", "7.0", "Bad (2000)"),
             row("5", "6.1", '"Show" (1999) {E1}'), row("7", "x", "Bad (2001)"), row("9", "5.0", "No year")]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no long, line string")
    got = [(r["votes"], r["score"], r["title"], r["episode"]) for r in
           movies.parse_rating_list(df, skip=2).orderBy("line_no").collect()]
    assert got == [(10001, 7.8, "Film", None), (5, 6.1, "Show", "E1")]


# --- movies -------------------------------------------------------------------

CREDIT_SCHEMA = "star string, title string, year int, num string, type string, episode string, " \
                "billing int, role string, gender string"
RATING_SCHEMA = "dist string, votes long, score double, title string, year int, num string, type string, episode string"


def credit(star, title, type_="THEATRICAL_MOVIE", gender="MALE", year=2000, num=None, episode=None):
    return (star, title, year, num, type_, episode, 1, None, gender)


def test_costar_counts_and_mirrors(spark):
    df = spark.createDataFrame([credit("A", "m1"), credit("B", "m1"), credit("C", "m1"), credit("A", "m2"),
                                credit("B", "m2"), credit("A", "s", "TV_SERIES"), credit("C", "s", "TV_SERIES")],
                               CREDIT_SCHEMA)
    assert rows(movies.costar_count(df)) == [("A", "B", 2), ("A", "C", 1), ("B", "C", 1)]
    directed = rows(movies.costar_count(df, directed=True))
    assert directed == sorted([("A", "B", 2), ("A", "C", 1), ("B", "C", 1),
                               ("B", "A", 2), ("C", "A", 1), ("C", "B", 1)], key=repr)
    assert len(rows(movies.costar_pairs(df, directed=True))) == 2 * len(rows(movies.costar_pairs(df)))


def test_repeated_credits_multiply_pairs(spark):
    df = spark.createDataFrame([credit("A", "m"), credit("A", "m"), credit("B", "m"), credit("B", "m", num="II")],
                               CREDIT_SCHEMA)
    assert rows(movies.costar_count(df)) == [("A", "B", 2)]
    assert len(movies.costar_pairs(df).collect()) == 2


def test_quality_labels(spark):
    df = spark.createDataFrame([("d", 10001, 7.8, "a", 1, None, "THEATRICAL_MOVIE", None),
                                ("d", 10000, 9.0, "b", 1, None, "THEATRICAL_MOVIE", None),
                                ("d", 20000, 7.7, "c", 1, None, "THEATRICAL_MOVIE", None),
                                ("d", None, 9.0, "e", 1, None, "THEATRICAL_MOVIE", None),
                                ("d", 5000, None, "f", 1, None, "THEATRICAL_MOVIE", None)], RATING_SCHEMA)
    got = rows(movies.split_by_quality(df).select("title", "quality"))
    assert got == [("a", "good"), ("b", "bad"), ("c", "bad"), ("f", "bad")]


def test_top_stars_include_zero_and_union_is_literal(spark):
    credits = spark.createDataFrame([credit("A", "good"), credit("A", "bad"), credit("B", "bad"),
                                     credit("C", "unrated", gender="FEMALE")], CREDIT_SCHEMA)
    ratings = spark.createDataFrame([("d", 20000, 9.0, "good", 2000, None, "THEATRICAL_MOVIE", None),
                                     ("d", 10, 9.0, "bad", 2000, None, "THEATRICAL_MOVIE", None)], RATING_SCHEMA)
    ranked = rows(movies.top_stars(credits, ratings).select("gender", "star", "good_movies", "rank"))
    assert ranked == [("FEMALE", "C", 0, 1), ("MALE", "A", 1, 1), ("MALE", "B", 0, 2)]
    union = rows(movies.star_counts_union(credits, ratings))
    assert union == [("A", "MALE", 0), ("A", "MALE", 1), ("B", "MALE", 0)]


def test_series_mean_and_best_episode(spark):
    ratings = spark.createDataFrame([("d", 1, 9.0, "S", 1999, None, "TV_SERIES", "e2"),
                                     ("d", 1, 9.0, "S", 1999, None, "TV_SERIES", "e1"),
                                     ("d", 1, 6.0, "S", 1999, None, "TV_SERIES", "e3"),
                                     ("d", 1, 1.0, "S", 1999, None, "TV_SERIES", None),
                                     ("d", 1, None, "S", 1999, None, "TV_SERIES", "e4")], RATING_SCHEMA)
    assert rows(movies.series_average(ratings)) == [("S#1999#null", "S", 1999, None, 3, 8.0)]
    assert rows(movies.series_best_episode(ratings)) == [("S#1999#null", "e1", 9.0, 8.0)]


# --- graph and search ----------------------------------------------------------

def edges_df(spark):
    return spark.createDataFrame([("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "D")], "src string, dst string")


def test_schema_of_parsed_titles(spark):
    df = spark.createDataFrame([("Film (2000)",)], "t string")
    fields = df.select(parse_title("t").alias("p")).schema["p"].dataType
    assert [f.dataType for f in fields.fields][:2] == [T.StringType(), T.IntegerType()]


# --- n-gram operators with documents, limits and top-k ----------------------------

def test_extract_ngrams_stay_inside_documents(spark):
    rnd = random.Random(3)
    rows_in, expected = [], []
    for d in range(6):
        doc_words = []
        for j in range(rnd.randint(1, 5)):
            ws = [rnd.choice(["a", "b", "c"]) for _ in range(rnd.randint(0, 3))]
            rows_in.append((f"d{d}", j, " ".join(ws)))
            doc_words += ws
        expected += [" ".join(doc_words[i:i + 3]) for i in range(len(doc_words) - 2)]
    df = spark.createDataFrame(rows_in, "doc string, line long, text string").repartition(3)
    got = tx.extract_ngrams(df, "text", "line", n=3, doc="doc")
    assert sorted(r["ngram"] for r in got.collect()) == sorted(expected)


def test_extract_ngrams_limit_and_counts_top_k(spark):
    df = lines_df(spark, ["a b a", "b a b"])
    assert [r["ngram"] for r in tx.extract_ngrams(df, "text", "line_no", n=2, limit=3).orderBy("pos").collect()] == \
        ["a b", "b a", "a b"]
    top = tx.ngram_count(df, "text", "line_no", n=2, k=1).collect()
    assert [(r["rank"], r["ngram"], r["count"]) for r in top] == [(1, "a b", 3)]


def test_directed_pair_labels(spark):
    df = spark.createDataFrame([credit("A", "m"), credit("B", "m")], CREDIT_SCHEMA)
    assert rows(movies.costar_count_directed(df)) == [("A", "B", "A#B", 1), ("B", "A", "B#A", 1)]


def test_write_records_batch_and_stream(spark, tmp_path):
    from quarry.streaming import feed as fd

    recs = spark.createDataFrame([("k1", "sismo"), (None, "calma")], "key string, value string")
    fd.write_records(recs, str(tmp_path / "topic"), str(tmp_path / "ck"))
    assert rows(spark.read.parquet(str(tmp_path / "topic"))) == sorted([("k1", "sismo"), (None, "calma")], key=repr)
    stream = spark.readStream.schema("key string, value string").parquet(str(tmp_path / "topic"))
    fd.write_records(ingest.filter_keywords(stream), str(tmp_path / "alerts"), str(tmp_path / "ck2"))
    assert rows(spark.read.parquet(str(tmp_path / "alerts"))) == [("k1", "sismo")]


def test_times_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([("2024-01-07 00:30:00\tu\t1\tx",), ("2024-01-13 23:59:59\tu\t2\ty",)], "value string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/Santiago", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            recs = ingest.to_event_records(df.withColumn("line_no", F.lit(1)), "value")
            results.append(sorted((r["key"], r["epoch"], r["wd"]) for r in recs.select(
                "key", F.unix_seconds("timestamp").alias("epoch"),
                weekday(F.substring("value", 1, 19)).alias("wd")).collect()))
        assert results[0] == results[1] == results[2] == [("1", 1704587400, 1), ("2", 1705190399, 7)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_buckets_stay_balanced_when_the_key_has_outliers(spark):
    keys = list(range(200)) + [10 ** 15]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    sizes = [r["n"] for r in ordering.add_buckets(df, "k", rows_per_bucket=20)
             .groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) >= 8 and max(sizes) <= 60
    got = rows(ordering.with_offsets(df, "k", 1, rows_per_bucket=20).select("k", "offset"))
    assert got == sorted([(k, i) for i, k in enumerate(keys)], key=repr)


def test_title_keys_spell_missing_parts(spark):
    df = spark.createDataFrame([credit("A", "Film", year=1999, num="II"), credit("B", "Show", year=None, num=None)],
                               CREDIT_SCHEMA)
    assert rows(movies.with_title_key(df).select("movie")) == [("Film##1999##II",), ("Show##-1##null",)]
    assert rows(movies.with_title_key(df, sep="#").select("movie")) == [("Film#1999#II",), ("Show#-1#null",)]


def test_salted_pairs_keep_multiplicities(spark):
    df = spark.createDataFrame([credit("A", "m"), credit("A", "m"), credit("B", "m"), credit("C", "m"),
                                credit("A", "m", num="II"), credit("C", "m", num="II")], CREDIT_SCHEMA)
    for hot in (1, 2, 100):
        assert rows(movies.costar_count(df, block_rows=hot)) == [("A", "B", 2), ("A", "C", 3), ("B", "C", 1)]
        assert len(movies.costar_pairs(df, directed=True, block_rows=hot).collect()) == 2 * (2 + 2 + 1 + 1)


def test_narrow_dump_keeps_rows_without_place_fields(spark):
    # Made-up dump whose lines end before the place fields, and one with five fields that say NULL.
    narrow = spark.createDataFrame([(1, "0\t2020\t7\t9"), (2, "1\t2021\tNULL\t10")], "line_no long, line string")
    kept, _ = ingest.clean_geo(narrow)
    assert [(r["created_at"], r["user_id"], r["country"]) for r in kept.orderBy("line_no").collect()] == [
        ("2020", "7", None), ("2021", None, None)]
