"""Jobs over acting credits and title ratings: list parsing, co-star pairs and
counts, credit/rating joins, quality routing, star rankings and series
ratings, from the parsed tables or from the raw lists end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as gr
from quarry.operators import movies as mv
from quarry.operators import ordering
from quarry.plans.common import output_dir, table
from quarry.plans.links import pagerank_sql
from quarry.sources.files import publish, write_delimited, write_split

TOP_K = 10


def _credits(spark, folder):
    return table(spark, folder, "star_credits")


def _ratings(spark, folder):
    return table(spark, folder, "title_ratings")


# --- raw lists ------------------------------------------------------------------

def parse_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title strings of the raw credit list parsed into their parts, one row per line."""
    return mv.parse_titles(table(spark, folder, "credit_list_lines"))


def parse_credit_list(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Credits of the raw list, one per star and title; also written as TSV with ``null`` for missing."""
    out = output_dir(spark, "parse_credit_list", out)
    res = publish(mv.parse_credit_list(table(spark, folder, "credit_list_lines")), f"{out}/table")
    write_delimited(res, f"{out}/credits")
    return res


def parse_rating_list(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ratings of the raw fixed-width list; also written as TSV with ``null`` for missing."""
    out = output_dir(spark, "parse_rating_list", out)
    res = publish(mv.parse_rating_list(table(spark, folder, "rating_list_lines")), f"{out}/table")
    write_delimited(res, f"{out}/ratings")
    return res


# --- co-stars -------------------------------------------------------------------

def costar_pairs_directed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ordered co-star pairs per theatrical movie (a bag); also written as ``movie<TAB>a#b``, gzipped."""
    out = output_dir(spark, "costar_pairs_directed", out)
    res = publish(mv.costar_pairs_directed(_credits(spark, folder)), f"{out}/table")
    write_delimited(res.select("movie", F.concat_ws("#", "star_a", "star_b")), f"{out}/pairs", gzip=True)
    return res


def costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered co-star pairs per theatrical movie, smaller name first (a bag)."""
    return mv.costar_pairs(_credits(spark, folder), directed=False)


def costar_count_directed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Co-credit counts per ordered star pair; also written as ``a#b<TAB>count``, gzipped.

    The table holds each pair once; its mirror and the labels are made on reading.
    """
    out = output_dir(spark, "costar_count_directed", out)
    res = mv.labelled_both_ways(publish(mv.costar_count(_credits(spark, folder)), f"{out}/table"))
    write_delimited(res.select("pair", "count"), f"{out}/counts", gzip=True)
    return res


def costar_count_sorted(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ordered-pair counts numbered by count descending, written as one ordered TSV."""
    out = output_dir(spark, "costar_count_sorted", out)
    counts = mv.both_ways(publish(mv.costar_count(_credits(spark, folder)), f"{out}/counts"))
    res = ordering.with_position(counts, [F.col("count").desc(), F.col("star_a"), F.col("star_b")])
    res = res.select("position", "star_a", "star_b", "count")
    write_delimited(res, f"{out}/sorted")
    return res


def costar_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Unordered pair counts with their position from most to least frequent; written sorted and gzipped."""
    out = output_dir(spark, "costar_count", out)
    counts = publish(mv.costar_count(_credits(spark, folder), directed=False), f"{out}/counts")
    res = ordering.with_position(counts, [F.col("count").desc(), F.col("star_a"), F.col("star_b")])
    res = res.select("star_a", "star_b", F.concat_ws("##", "star_a", "star_b").alias("label"), "count", "position")
    write_delimited(res.select("label", "count"), f"{out}/sorted", gzip=True)
    return res


def costar_top_pairs_from_raw_list(spark: SparkSession, folder: str, k: int = TOP_K,
                                   out: str | None = None) -> DataFrame:
    """The raw credit list to its ``k`` most frequent theatrical co-star pairs.

    The parsed credits are stored once, so the pair join and its hot-movie
    check read them instead of parsing the list again.
    """
    out = output_dir(spark, "costar_top_pairs_from_raw_list", out)
    credits = publish(mv.parse_credit_list(table(spark, folder, "credit_list_lines")), f"{out}/credits")
    top = ordering.top_k(mv.costar_count(credits), k, [F.col("count").desc(), F.col("star_a"), F.col("star_b")])
    return top.select(F.col("rank").cast("int"), "star_a", "star_b", "count")


# --- ratings --------------------------------------------------------------------

def costar_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Degrees of separation: how many shared movies lie between the most active star and every other."""
    return mv.costar_distance(table(spark, folder, "star_credits"))


def costar_pagerank(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ten-update PageRank of the co-star graph: ``id, rank`` per star.

    Two stars are linked (both ways, once) when they share a theatrical movie,
    so a star's rank grows with the number and standing of distinct partners.
    The edges come from the pair counts, which hold each pair once; the ranks
    are also written as ``star<TAB>rank``. Stars are numbered first, as there
    are far more edges than names.
    """
    out = output_dir(spark, "costar_pagerank", out)
    credits = _credits(spark, folder)
    stars = publish(ordering.with_position(credits.select("star").distinct(), "star", out="id"), f"{out}/stars")
    numbered = credits.join(stars, "star").drop("star").withColumnRenamed("id", "star")
    edges = mv.both_ways(publish(mv.costar_count(numbered), f"{out}/pairs")).select(
        F.col("star_a").alias("src"), F.col("star_b").alias("dst"))
    res = publish(gr.pagerank(edges).join(stars, "id").select(F.col("star").alias("id"), "rank"), f"{out}/table")
    write_delimited(res, f"{out}/ranks")
    return res


def credits_ratings_join(spark: SparkSession, folder: str) -> DataFrame:
    """Theatrical credits joined to their ratings: movie, star, gender, votes, score."""
    return mv.join_credits_ratings(_credits(spark, folder), _ratings(spark, folder))


def quality_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every rating row labelled good or bad; also written as two outputs, one per label."""
    out = output_dir(spark, "quality_split", out)
    res = publish(mv.split_by_quality(_ratings(spark, folder)), f"{out}/table")
    for label in ("good", "bad"):
        write_delimited(res.filter(F.col("quality") == label).drop("quality"), f"{out}/{label}")
    return res


def good_movie_count(spark: SparkSession, folder: str) -> DataFrame:
    """Good theatrical movies per star and gender, for stars with at least one."""
    return mv.good_movie_count(_credits(spark, folder), _ratings(spark, folder))


def top_stars_by_gender(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Actors and actresses ranked by good theatrical movies, zero included; written per gender."""
    out = output_dir(spark, "top_stars_by_gender", out)
    res = mv.top_stars(_credits(spark, folder), _ratings(spark, folder))
    res = publish(res.select("gender", "star", "good_movies", "rank"), f"{out}/table")
    write_split(res.select("gender", "rank", "star", "good_movies"), "gender", f"{out}/by_gender", ["rank"])
    return res


def star_counts_union(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Good-movie counts plus zero rows for stars with a bad movie; written per gender by count."""
    out = output_dir(spark, "star_counts_union", out)
    res = publish(mv.star_counts_union(_credits(spark, folder), _ratings(spark, folder)), f"{out}/table")
    genders = res.filter(F.col("gender").isin("MALE", "FEMALE"))
    write_split(genders, "gender", f"{out}/by_gender", [F.col("count").desc(), F.col("star")])
    return res


def top_stars_all_types(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top ``k`` stars per gender joining credits to ratings of every type on the title key alone."""
    credits = _credits(spark, folder).filter(F.col("gender").isin("MALE", "FEMALE"))
    sq = mv.star_quality(credits, _ratings(spark, folder), type_=None, keep_unrated=False)
    ranked = ordering.top_k_per_group(sq.select("gender", "star", F.col("good").alias("good_titles")), k, "gender",
                                      [F.col("good_titles").desc(), F.col("star")], out="rank")
    return ranked.select("gender", F.col("rank").cast("int"), "star", "good_titles")


def top_stars_from_raw_lists(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The raw credit and rating lists to the ``k`` stars with most good theatrical movies."""
    credits = mv.parse_credit_list(table(spark, folder, "credit_list_lines")).withColumn("gender", F.lit("ALL"))
    ratings = mv.parse_rating_list(table(spark, folder, "rating_list_lines"))
    sq = mv.star_quality(credits, ratings)
    top = ordering.top_k(sq, k, [F.col("good").desc(), F.col("star")])
    return top.select(F.col("rank").cast("int"), "star", F.col("good").alias("good_movies"))


def series_average_rating(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mean episode score per TV series; also written as ``series<TAB>mean``."""
    out = output_dir(spark, "series_average_rating", out)
    res = publish(mv.series_average(_ratings(spark, folder)), f"{out}/table")
    write_delimited(res.select("series", "mean_score"), f"{out}/means")
    return res


def series_best_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Best episode, its score and the mean score per TV series."""
    return mv.series_best_episode(_ratings(spark, folder))


def series_best_episode_from_raw_list(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rating list to each series' best episode and mean episode score."""
    return mv.series_best_episode(mv.parse_rating_list(table(spark, folder, "rating_list_lines")))


def title_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The raw credit and rating lists to one catalogue of all titles that either holds."""
    return mv.title_catalog(mv.parse_credit_list(table(spark, folder, "credit_list_lines")),
                            mv.parse_rating_list(table(spark, folder, "rating_list_lines")))


# --- reference SQL (DuckDB) -----------------------------------------------------

_KEY_JOIN = "a.title = b.title AND a.year IS NOT DISTINCT FROM b.year AND a.num IS NOT DISTINCT FROM b.num"
_MOVIE = "concat_ws('##', a.title, CAST(a.year AS VARCHAR), coalesce(a.num, 'null'))"
_THEATRICAL_CREDITS = "(SELECT * FROM star_credits WHERE type = 'THEATRICAL_MOVIE')"
_THEATRICAL_RATINGS = "(SELECT * FROM title_ratings WHERE type = 'THEATRICAL_MOVIE')"
_GOOD = "(votes >= 10001 AND score >= 7.8)"
_BAD = "(votes < 10001 OR score < 7.8)"

COSTAR_PAIRS_DIRECTED_SQL = f"""
SELECT {_MOVIE} AS movie, a.star AS star_a, b.star AS star_b
FROM {_THEATRICAL_CREDITS} a JOIN {_THEATRICAL_CREDITS} b ON {_KEY_JOIN} AND a.star <> b.star
"""

COSTAR_PAIRS_SQL = f"""
SELECT {_MOVIE} AS movie, a.star AS star_a, b.star AS star_b
FROM {_THEATRICAL_CREDITS} a JOIN {_THEATRICAL_CREDITS} b ON {_KEY_JOIN} AND a.star < b.star
"""

COSTAR_COUNT_DIRECTED_SQL = f"""
SELECT star_a, star_b, star_a || '#' || star_b AS pair, count(*) AS count FROM ({COSTAR_PAIRS_DIRECTED_SQL}) p
GROUP BY star_a, star_b
"""

COSTAR_COUNT_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, star_a, star_b) AS position, star_a, star_b, count
FROM ({COSTAR_COUNT_DIRECTED_SQL}) c
"""

COSTAR_COUNT_SQL = f"""
SELECT star_a, star_b, star_a || '##' || star_b AS label, count,
       row_number() OVER (ORDER BY count DESC, star_a, star_b) AS position
FROM (SELECT star_a, star_b, count(*) AS count FROM ({COSTAR_PAIRS_SQL}) p GROUP BY star_a, star_b) c
"""

COSTAR_DISTANCE_SQL = f"""
WITH RECURSIVE casts AS MATERIALIZED (SELECT DISTINCT star, struct_pack(title, year, num) AS movie FROM {_THEATRICAL_CREDITS} a),
reached(star, distance) USING KEY (star) AS (
  SELECT star, 0 FROM (SELECT star FROM casts GROUP BY star ORDER BY count(*) DESC, star LIMIT 1) c
  UNION
  SELECT DISTINCT b.star, r.distance + 1
  FROM reached r JOIN casts a ON a.star = r.star JOIN casts b ON b.movie IS NOT DISTINCT FROM a.movie
  WHERE b.star NOT IN (SELECT star FROM recurring.reached))
SELECT star, distance FROM (SELECT DISTINCT star FROM casts) s LEFT JOIN reached USING (star)
"""

COSTAR_PAGERANK_SQL = pagerank_sql(
    edges=f"(SELECT DISTINCT star_a AS src, star_b AS dst FROM ({COSTAR_PAIRS_DIRECTED_SQL}) p)")

CREDITS_RATINGS_JOIN_SQL = f"""
SELECT {_MOVIE} AS movie, a.star, a.gender, b.votes, b.score
FROM {_THEATRICAL_CREDITS} a JOIN {_THEATRICAL_RATINGS} b ON {_KEY_JOIN}
"""

QUALITY_SPLIT_SQL = f"""
SELECT *, CASE WHEN {_GOOD} THEN 'good' ELSE 'bad' END AS quality FROM title_ratings WHERE {_GOOD} OR {_BAD}
"""

_JOINED = f"""(SELECT a.star, a.gender, b.votes, b.score
  FROM {_THEATRICAL_CREDITS} a JOIN {_THEATRICAL_RATINGS} b ON {_KEY_JOIN})"""

GOOD_MOVIE_COUNT_SQL = f"""
SELECT star, gender, count(*) AS good_movies FROM {_JOINED} j WHERE {_GOOD} GROUP BY star, gender
"""

TOP_STARS_BY_GENDER_SQL = f"""
SELECT gender, star, good_movies, row_number() OVER (PARTITION BY gender ORDER BY good_movies DESC, star) AS rank
FROM (SELECT a.star, a.gender, CAST(count(*) FILTER (WHERE b.votes >= 10001 AND b.score >= 7.8) AS BIGINT) AS good_movies
      FROM {_THEATRICAL_CREDITS} a LEFT JOIN {_THEATRICAL_RATINGS} b ON {_KEY_JOIN}
      WHERE a.gender IN ('MALE', 'FEMALE') GROUP BY a.star, a.gender) s
"""

STAR_COUNTS_UNION_SQL = f"""
SELECT star, gender, count(*) AS count FROM {_JOINED} j WHERE {_GOOD} GROUP BY star, gender
UNION ALL
SELECT DISTINCT star, gender, CAST(0 AS BIGINT) AS count FROM {_JOINED} j WHERE {_BAD}
"""

TOP_STARS_ALL_TYPES_SQL = f"""
SELECT gender, CAST(rank AS INTEGER) AS rank, star, good_titles FROM (
  SELECT gender, star, good_titles, row_number() OVER (PARTITION BY gender ORDER BY good_titles DESC, star) AS rank
  FROM (SELECT a.star, a.gender, CAST(count(*) FILTER (WHERE b.votes >= 10001 AND b.score >= 7.8) AS BIGINT) AS good_titles
        FROM star_credits a JOIN title_ratings b ON {_KEY_JOIN}
        WHERE a.gender IN ('MALE', 'FEMALE')
        GROUP BY a.star, a.gender) s) r
WHERE rank <= 10
"""

SERIES_AVERAGE_RATING_SQL = """
SELECT concat_ws('#', title, CAST(year AS VARCHAR), coalesce(num, 'null')) AS series, title, year, num,
       count(score) AS episodes, avg(score) AS mean_score
FROM title_ratings WHERE type = 'TV_SERIES' AND episode IS NOT NULL GROUP BY title, year, num
"""

SERIES_BEST_EPISODE_SQL = """
SELECT concat_ws('#', title, CAST(year AS VARCHAR), coalesce(num, 'null')) AS series,
       arg_min(episode, (-score, episode)) AS best_episode, max(score) AS best_score, avg(score) AS mean_score
FROM title_ratings WHERE type = 'TV_SERIES' AND episode IS NOT NULL AND score IS NOT NULL GROUP BY title, year, num
"""


def title_parse_sql(source: str, text: str, keep: str = "line_no") -> str:
    """SQL applying the title grammar to expression ``text`` of ``source``; rows without a year token drop."""
    year_re = r"^(.*)(\([12][890]\d{2}/?[IVX]*\))"
    unknown_re = r"^(.*?)(\(\?\?\?\?[^)]*\))"
    return f"""
SELECT {keep}, CASE WHEN tv THEN CASE WHEN length(name) >= 2 THEN substring(name, 2, length(name) - 2) ELSE '' END
                    ELSE name END AS title,
       CASE WHEN known THEN CAST(substring(token, 2, 4) AS INTEGER) END AS year,
       CASE WHEN contains(token, '/') THEN regexp_extract(token, '/([^)]*)\\)', 1) END AS num,
       CASE WHEN tv AND contains(t, '(mini') THEN 'TV_MINI_SERIES' WHEN tv THEN 'TV_SERIES'
            WHEN contains(details, '(TV)') THEN 'TV_MOVIE' WHEN contains(details, '(V)') THEN 'VIDEO_MOVIE'
            WHEN contains(details, '(VG)') THEN 'VIDEO_GAME' ELSE 'THEATRICAL_MOVIE' END AS type,
       CASE WHEN tv AND regexp_matches(details, '\\{{[^}}]*\\}}') THEN regexp_extract(details, '\\{{([^}}]*)\\}}', 1) END
         AS episode,
       CASE WHEN regexp_matches(details, '<[^>]*>') AND regexp_matches(regexp_extract(details, '<([^>]*)>', 1), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_extract(details, '<([^>]*)>', 1) AS INTEGER) END AS billing,
       CASE WHEN regexp_matches(details, '\\[[^\\]]*\\]') THEN regexp_extract(details, '\\[([^\\]]*)\\]', 1) END AS role
FROM (
  SELECT *, CASE WHEN start > 2 THEN substring(t, 1, start - 2) ELSE '' END AS name,
         substring(t, start + length(token)) AS details, starts_with(t, '"') AS tv
  FROM (
    SELECT *, CASE WHEN known THEN kt ELSE ut END AS token,
           CASE WHEN known THEN length(kp) ELSE length(up) END + 1 AS start
    FROM (
      SELECT *, regexp_extract(t, '{year_re}', 1) AS kp, regexp_extract(t, '{year_re}', 2) AS kt,
             regexp_extract(t, '{unknown_re}', 1) AS up, regexp_extract(t, '{unknown_re}', 2) AS ut,
             regexp_extract(t, '{year_re}', 2) <> '' AS known
      FROM (SELECT {keep}, regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM ({source}) s) a
    ) b
    WHERE kt <> '' OR ut <> ''
  ) c
) d
"""


def _after_header(t: str, n: int) -> str:
    return f"""(SELECT * FROM {t} WHERE line_no > (SELECT max(line_no) FROM (SELECT line_no FROM {t} ORDER BY line_no LIMIT {n}) h))"""


PARSE_TITLES_SQL = title_parse_sql(
    f"SELECT line_no, line FROM {_after_header('credit_list_lines', 239)} b WHERE line <> '' AND instr(line, chr(9)) > 0",
    "substring(line, instr(line, chr(9)) + 1)")

_CREDIT_BLOCKS_SQL = f"""
SELECT f.line_no, s.star, f.line FROM (
  SELECT line_no, line, coalesce(sum(CASE WHEN line = '' THEN 1 ELSE 0 END)
           OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS block
  FROM {_after_header('credit_list_lines', 239)} b) f
JOIN (SELECT block, split_part(first, chr(9), 1) AS star FROM (
        SELECT block, arg_min(line, line_no) AS first FROM (
          SELECT line_no, line, coalesce(sum(CASE WHEN line = '' THEN 1 ELSE 0 END)
                   OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS block
          FROM {_after_header('credit_list_lines', 239)} b) x
        WHERE line <> '' GROUP BY block) h
      WHERE instr(first, chr(9)) > 1) s ON s.block = f.block
WHERE f.line <> '' AND instr(f.line, chr(9)) > 0
"""

PARSE_CREDIT_LIST_SQL = f"""
SELECT line_no, star, title, year, num, type, episode, billing, role FROM (
  SELECT p.*, c.star, row_number() OVER (PARTITION BY c.star, p.title, p.year, p.type, p.role, p.billing
                                         ORDER BY p.line_no) AS rn
  FROM ({title_parse_sql(_CREDIT_BLOCKS_SQL, "substring(line, instr(line, chr(9)) + 1)")}) p
  JOIN ({_CREDIT_BLOCKS_SQL}) c ON c.line_no = p.line_no) r
WHERE rn = 1
"""

_RATING_LINES_SQL = f"""
SELECT line_no, line, substring(line, 7, 10) AS dist,
       regexp_replace(substring(line, 18, 8), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS v,
       regexp_replace(substring(line, 27, 5), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS sc
FROM {_after_header('rating_list_lines', 296)} b WHERE length(line) >= 33
"""

PARSE_RATING_LIST_SQL = f"""
SELECT r.line_no, r.dist, TRY_CAST(r.v AS BIGINT) AS votes, TRY_CAST(r.sc AS DOUBLE) AS score,
       p.title, p.year, p.num, p.type, p.episode
FROM ({_RATING_LINES_SQL}) r JOIN ({title_parse_sql(_RATING_LINES_SQL, "substring(line, 33)")}) p ON p.line_no = r.line_no
WHERE regexp_matches(r.v, '^[+-]?[0-9]+$') AND regexp_matches(r.sc, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
  AND TRY_CAST(r.v AS BIGINT) IS NOT NULL AND TRY_CAST(r.sc AS DOUBLE) IS NOT NULL
"""

COSTAR_TOP_PAIRS_FROM_RAW_LIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, star_a, star_b) AS INTEGER) AS rank, star_a, star_b, count FROM (
  SELECT a.star AS star_a, b.star AS star_b, count(*) AS count
  FROM ({PARSE_CREDIT_LIST_SQL}) a JOIN ({PARSE_CREDIT_LIST_SQL}) b ON {_KEY_JOIN} AND a.star < b.star
  WHERE a.type = 'THEATRICAL_MOVIE' AND b.type = 'THEATRICAL_MOVIE' GROUP BY a.star, b.star) c
ORDER BY count DESC, star_a, star_b LIMIT 10
"""

TOP_STARS_FROM_RAW_LISTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY good_movies DESC, star) AS INTEGER) AS rank, star, good_movies FROM (
  SELECT a.star, CAST(count(b.line_no) FILTER (WHERE b.votes >= 10001 AND b.score >= 7.8) AS BIGINT) AS good_movies
  FROM (SELECT * FROM ({PARSE_CREDIT_LIST_SQL}) c WHERE type = 'THEATRICAL_MOVIE') a
  LEFT JOIN (SELECT * FROM ({PARSE_RATING_LIST_SQL}) r WHERE type = 'THEATRICAL_MOVIE') b ON {_KEY_JOIN}
  GROUP BY a.star) s
ORDER BY good_movies DESC, star LIMIT 10
"""

SERIES_BEST_EPISODE_FROM_RAW_LIST_SQL = f"""
SELECT concat_ws('#', title, coalesce(CAST(year AS VARCHAR), '-1'), coalesce(num, 'null')) AS series,
       arg_min(episode, (-score, episode)) AS best_episode, max(score) AS best_score, avg(score) AS mean_score
FROM ({PARSE_RATING_LIST_SQL}) r WHERE type = 'TV_SERIES' AND episode IS NOT NULL GROUP BY title, year, num
"""

TITLE_CATALOG_SQL = f"""
WITH c AS ({PARSE_CREDIT_LIST_SQL}), r AS ({PARSE_RATING_LIST_SQL}),
titles AS (SELECT title, year, num, type FROM c UNION SELECT title, year, num, type FROM r),
own AS (SELECT * FROM r WHERE episode IS NULL
        QUALIFY row_number() OVER (PARTITION BY title, year, num, type ORDER BY line_no DESC) = 1),
leads AS (SELECT * FROM c WHERE billing IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY title, year, num, type ORDER BY billing, star) = 1),
casts AS (SELECT title, year, num, type, count(DISTINCT star) AS stars FROM c GROUP BY ALL),
episodes AS (SELECT title, year, num, type, count(DISTINCT episode) AS n FROM r GROUP BY ALL)
SELECT t.title, t.year, t.num, t.type, own.votes, own.score, coalesce(casts.stars, 0) AS stars,
       leads.star AS lead_star, coalesce(episodes.n, 0) AS rated_episodes
FROM titles t
""" + "\n".join(
    f"LEFT JOIN {part} ON t.title = {part}.title AND t.type = {part}.type"
    f" AND t.year IS NOT DISTINCT FROM {part}.year AND t.num IS NOT DISTINCT FROM {part}.num"
    for part in ("own", "leads", "casts", "episodes"))
