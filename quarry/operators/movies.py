"""Movie-credit and rating analytics: list parsing, co-star pairs and counts,
credit/rating joins, quality routing, star rankings and series ratings.

A title is identified by ``(title, year, num)`` where a null ``num`` equals
only null, so every join on it uses ``eqNullSafe``. Pair generation is
inherently quadratic in cast size; counts first reduce credits to
``(movie, star, multiplicity)``, and movies with very many rows are salted so
their pairs are produced by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import java_trim
from quarry.functions.titles import TITLE_FIELDS, parse_title, title_key
from quarry.operators.graph import partitions
from quarry.operators.ordering import top_k_per_group, with_offsets, with_position
from quarry.operators.related import distances

THEATRICAL = "THEATRICAL_MOVIE"
KEY = ("title", "year", "num")
# A rating is good with at least this many votes and at least this score.
GOOD_MIN_VOTES = 10001
GOOD_MIN_SCORE = 7.8
# Header lines that open the raw credit and rating lists.
CREDIT_LIST_HEADER = 239
RATING_LIST_HEADER = 296


def skip_header(lines: DataFrame, n: int, order_col: str = "line_no") -> DataFrame:
    """Drop the first ``n`` rows in ``order_col`` order (a top-``n`` scan finds the cut)."""
    if n <= 0:
        return lines
    cut = lines.select(order_col).orderBy(order_col).limit(n).agg(F.max(order_col)).first()[0]
    return lines if cut is None else lines.filter(F.col(order_col) > F.lit(cut))


def _after_first_tab(line: Column) -> Column:
    return F.when(F.instr(line, "\t") > 0, F.substring(line, F.instr(line, "\t") + 1, F.length(line) + 1))


def _title_columns(parsed: str = "_t") -> list[Column]:
    return [F.col(f"{parsed}.{f}").alias(f) for f in TITLE_FIELDS]


def parse_titles(lines: DataFrame, skip: int = CREDIT_LIST_HEADER, col: str = "line",
                 order_col: str = "line_no") -> DataFrame:
    """Parse the title text (after the first tab) of every non-empty list line past the header."""
    body = skip_header(lines, skip, order_col).filter(F.col(col) != "")
    parsed = body.select(order_col, parse_title(_after_first_tab(F.col(col))).alias("_t"))
    return parsed.filter(F.col("_t").isNotNull()).select(order_col, *_title_columns())


def parse_credit_list(lines: DataFrame, skip: int = CREDIT_LIST_HEADER, col: str = "line",
                      order_col: str = "line_no",
                      dedupe_key=("title", "year", "type", "role", "billing")) -> DataFrame:
    """One credit row per star and title from the blank-line-separated list.

    A block is a maximal run of non-empty lines: its id is the number of empty
    lines before it, a running count over line order (``with_offsets``), so
    no block needs a global window. The star is the text before the first tab
    of the block's first line; blocks with an empty star or no tab there are
    dropped. Within a star, credits equal in ``dedupe_key`` (nulls equal) keep
    the lowest line.
    """
    body = skip_header(lines, skip, order_col).select(order_col, col)
    blocks = with_offsets(body, order_col, F.when(F.col(col) == "", 1).otherwise(0), out="_block")
    filled = blocks.filter(F.col(col) != "")
    heads = (filled.groupBy("_block").agg(F.min_by(col, order_col).alias("_first"))
             .filter(F.instr("_first", "\t") > 1)
             .select("_block", F.substring_index("_first", "\t", 1).alias("star")))
    credits = (filled.join(heads, "_block")
               .select(order_col, "star", parse_title(_after_first_tab(F.col(col))).alias("_t"))
               .filter(F.col("_t").isNotNull())
               .select(order_col, "star", *_title_columns()))
    rest = [c for c in (order_col, *TITLE_FIELDS) if c not in dedupe_key]
    kept = (credits.groupBy("star", *dedupe_key)
            .agg(F.min(F.struct(*rest)).alias("_k")))
    return kept.select(F.col(f"_k.{order_col}").alias(order_col), "star",
                       *[F.col(f) if f in dedupe_key else F.col(f"_k.{f}").alias(f) for f in TITLE_FIELDS])


def parse_rating_list(lines: DataFrame, skip: int = RATING_LIST_HEADER, col: str = "line",
                      order_col: str = "line_no") -> DataFrame:
    """Parse the fixed-width rating list; only short or unparsable lines are dropped.

    Zero-based, end-exclusive columns: dist [6,16), votes [17,25), score
    [26,31), title from 32.
    """
    line = F.col(col)
    body = skip_header(lines, skip, order_col).filter(F.length(line) >= 33)
    votes = java_trim(F.substring(line, 18, 8))
    score = java_trim(F.substring(line, 27, 5))
    rows = body.select(
        order_col,
        F.substring(line, 7, 10).alias("dist"),
        F.when(votes.rlike(r"^[+-]?\d+$"), votes.try_cast("bigint")).alias("votes"),
        F.when(score.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), score.try_cast("double")).alias("score"),
        parse_title(F.substring(line, 33, F.length(line) + 1)).alias("_t"))
    rows = rows.filter(F.col("votes").isNotNull() & F.col("score").isNotNull() & F.col("_t").isNotNull())
    return rows.select(order_col, "dist", "votes", "score",
                       *[F.col(f"_t.{f}").alias(f) for f in ("title", "year", "num", "type", "episode")])


def filter_titles(df: DataFrame, type_: str | None = THEATRICAL, require_episode: bool = False) -> DataFrame:
    """Keep rows of one title type (all when ``None``); optionally only rows naming an episode."""
    if type_ is not None:
        df = df.filter(F.col("type") == type_)
    if require_episode:
        df = df.filter(F.col("episode").isNotNull())
    return df


def _key_match(a: DataFrame, b: DataFrame) -> Column:
    return ((a["title"] == b["title"]) & a["year"].eqNullSafe(b["year"]) & a["num"].eqNullSafe(b["num"]))


def with_title_key(df: DataFrame, sep: str = "##", out: str = "movie") -> DataFrame:
    """Add ``title<sep>year<sep>num`` (missing num written ``null``)."""
    return df.withColumn(out, title_key(sep=sep))


# Rows of one movie that meet in a task are at most this many from each side.
BLOCK_ROWS = 2_000
# Counting deals stars into more parts when all casts together, as one, would exceed this many rows a part.
COUNT_BLOCK_ROWS = 1_000
# Ordered pairs, repeats over movies included, that one task counts on average.
PAIRS_PER_TASK = 2_000_000


def _star_pairs(rows: DataFrame, directed: bool, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Self-join ``rows`` (``star`` plus the title key) into star pairs of the same movie.

    Every movie is cut into blocks of about ``block_rows`` rows by a hash of
    the star, and each block meets each block in a join key of its own. A pair
    appears exactly once, and no key has more than ``block_rows`` squared pairs
    to make, however large a cast is.
    """
    sizes = rows.groupBy(*KEY).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_blocks"))
    r, n = rows.alias("r"), sizes.alias("n")
    cut = (r.join(n, _key_match(r, n)).select("r.*", "_blocks")
           .withColumn("_own", F.pmod(F.xxhash64("star"), F.col("_blocks")).cast("int"))
           .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    a, b = cut.alias("a"), cut.alias("b")
    star_cond = (F.col("a.star") != F.col("b.star")) if directed else (F.col("a.star") < F.col("b.star"))
    return a.join(b, _key_match(a, b) & (F.col("a._own") == F.col("b._other"))
                  & (F.col("a._other") == F.col("b._own")) & star_cond)


def costar_pairs(credits: DataFrame, directed: bool = False, type_: str | None = THEATRICAL,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every pair of credit rows of one movie with different stars: ``movie, star_a, star_b``.

    Unordered pairs keep ``star_a < star_b``; directed pairs emit both orders.
    Repeated credits multiply (bag semantics).
    """
    c = filter_titles(credits, type_).select("star", *KEY)
    return _star_pairs(c, directed, block_rows).select(
        title_key("a.title", "a.year", "a.num").alias("movie"),
        F.col("a.star").alias("star_a"), F.col("b.star").alias("star_b"))


def _counted_pairs(rows: DataFrame, block_rows: int) -> DataFrame:
    """Unordered star pairs of ``rows`` (``star``, ``m`` and the title key) with their count over all movies.

    Stars are dealt into parts by hash, and every two parts meet in one task
    with all movies that they share. So all movies of a pair are counted where
    the pair is made: only credits are shuffled, once for each part, not pairs.
    """
    rows = rows.filter(F.col("star").isNotNull() & F.col("title").isNotNull())
    n = F.col("n").cast("double")
    met = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(n * n)).first()[0] or 1.0
    parts = math.ceil(math.sqrt(met) / block_rows)
    tasks = max(partitions(rows), math.ceil(met / PAIRS_PER_TASK))
    own, member = F.col("_own"), F.struct("star", "m")
    dealt = (rows.withColumn("_own", F.pmod(F.xxhash64("star"), F.lit(parts)).cast("int"))
             .withColumn("_met", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
             .select("star", *KEY, "m", "_own", F.least("_own", "_met").alias("_x"), F.greatest("_own", "_met").alias("_y"))
             .repartition(tasks, "_x", "_y"))
    casts = dealt.groupBy("_x", "_y", *KEY).agg(F.collect_list(F.when(own == F.col("_x"), member)).alias("a"),
                                                F.collect_list(F.when(own == F.col("_y"), member)).alias("b"))
    pairs = casts.select("_x", "_y", F.explode("a").alias("a"), "b").select("_x", "_y", "a", F.explode("b").alias("b"))
    return (pairs.filter((F.col("_x") != F.col("_y")) | (F.col("a.star") < F.col("b.star")))
            .groupBy("_x", "_y", F.least("a.star", "b.star").alias("star_a"), F.greatest("a.star", "b.star").alias("star_b"))
            .agg(F.sum(F.col("a.m") * F.col("b.m")).cast("long").alias("count"))
            .select("star_a", "star_b", "count"))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Every row of ``star_a, star_b, count`` and its mirror."""
    both = F.array(F.struct(F.col("star_a").alias("x"), F.col("star_b").alias("y")),
                   F.struct(F.col("star_b").alias("x"), F.col("star_a").alias("y")))
    return (pairs.select(F.explode(both).alias("p"), "count")
            .select(F.col("p.x").alias("star_a"), F.col("p.y").alias("star_b"), "count"))


def costar_count(credits: DataFrame, directed: bool = False, type_: str | None = THEATRICAL,
                 block_rows: int = COUNT_BLOCK_ROWS) -> DataFrame:
    """Co-credit counts per star pair: ``star_a, star_b, count``.

    Credits are first reduced to one row per (movie, star) with its
    multiplicity, so repeated credits cost nothing extra; a pair's count is
    the sum of products of multiplicities. Directed counts mirror the
    unordered ones instead of counting twice.
    """
    m = filter_titles(credits, type_).groupBy("star", *KEY).agg(F.count(F.lit(1)).alias("m"))
    pairs = _counted_pairs(m, block_rows)
    return both_ways(pairs) if directed else pairs


def costar_pairs_directed(credits: DataFrame, type_: str | None = THEATRICAL) -> DataFrame:
    """Both orders of every co-star pair per movie (a bag)."""
    return costar_pairs(credits, directed=True, type_=type_)


def labelled_both_ways(counts: DataFrame, sep: str = "#") -> DataFrame:
    """Unordered counts as one row per ordered pair with the label ``a<sep>b``: ``star_a, star_b, pair, count``."""
    return both_ways(counts).select("star_a", "star_b", F.concat_ws(sep, "star_a", "star_b").alias("pair"), "count")


def costar_count_directed(credits: DataFrame, type_: str | None = THEATRICAL, sep: str = "#") -> DataFrame:
    """Co-credit counts per ordered pair with the label ``a<sep>b``: ``star_a, star_b, pair, count``."""
    return labelled_both_ways(costar_count(credits, type_=type_), sep)


def costar_distance(credits: DataFrame, type_: str | None = THEATRICAL) -> DataFrame:
    """How many shared movies lie between the star with the most movies and every other: ``star, distance``.

    Of several such stars the first by name is the centre. ``distance`` is null
    for stars whom no chain of movies links to it.
    """
    # The year and the length of the number come first, so different movies never get the same text.
    movie = F.concat_ws(":", F.coalesce(F.col("year").cast("string"), F.lit("")), F.coalesce(F.length("num"), F.lit(-1)),
                        F.concat(F.coalesce("num", F.lit("")), "title")).alias("movie")
    casts = filter_titles(credits, type_).select("star", movie).distinct()
    centre = casts.groupBy("star").agg(F.count(F.lit(1)).alias("movies")).orderBy(F.col("movies").desc(), "star").first()
    return distances(casts, centre["star"] if centre else "", "star", "movie").withColumnRenamed("member", "star")


def join_credits_ratings(credits: DataFrame, ratings: DataFrame, type_: str | None = THEATRICAL) -> DataFrame:
    """Credits joined to ratings on the title key: ``movie, star, gender, votes, score``."""
    c = filter_titles(credits, type_).select("star", "gender", *KEY).alias("c")
    r = filter_titles(ratings, type_).select("votes", "score", *KEY).alias("r")
    return c.join(r, _key_match(c, r)).select(title_key("c.title", "c.year", "c.num").alias("movie"),
                                              "c.star", "c.gender", "r.votes", "r.score")


def quality(votes="votes", score="score", min_votes: int = GOOD_MIN_VOTES,
            min_score: float = GOOD_MIN_SCORE) -> Column:
    """'good', 'bad' or null (a null comparison makes a row neither)."""
    v = F.col(votes) if isinstance(votes, str) else votes
    s = F.col(score) if isinstance(score, str) else score
    good = (v >= min_votes) & (s >= F.lit(min_score).cast("double"))
    bad = (v < min_votes) | (s < F.lit(min_score).cast("double"))
    return F.when(good, F.lit("good")).when(bad, F.lit("bad"))


def split_by_quality(ratings: DataFrame, out: str = "quality") -> DataFrame:
    """Label every rating row good or bad; rows that are neither are dropped."""
    return ratings.withColumn(out, quality()).filter(F.col(out).isNotNull())


def title_quality(ratings: DataFrame, type_: str | None = THEATRICAL) -> DataFrame:
    """Good and bad rating rows per title key: one row per key.

    Pre-aggregating ratings means a credit meets one row per title instead of
    one per rating row, however many episodes a series has.
    """
    q = quality()
    return (filter_titles(ratings, type_).groupBy(*KEY)
            .agg(F.count_if(q == "good").alias("n_good"), F.count_if(q == "bad").alias("n_bad")))


def star_quality(credits: DataFrame, ratings: DataFrame, type_: str | None = THEATRICAL,
                 keep_unrated: bool = True) -> DataFrame:
    """Good and bad joined rows per (star, gender)."""
    c = filter_titles(credits, type_).select("star", "gender", *KEY).alias("c")
    q = title_quality(ratings, type_).alias("q")
    joined = c.join(q, _key_match(c, q), "left" if keep_unrated else "inner")
    return (joined.groupBy("c.star", "c.gender")
            .agg(F.coalesce(F.sum("q.n_good"), F.lit(0)).cast("long").alias("good"),
                 F.coalesce(F.sum("q.n_bad"), F.lit(0)).cast("long").alias("bad")))


def good_movie_count(credits: DataFrame, ratings: DataFrame, type_: str | None = THEATRICAL) -> DataFrame:
    """Good joined rows per (star, gender), for those with at least one."""
    sq = star_quality(credits, ratings, type_, keep_unrated=False)
    return sq.filter(F.col("good") > 0).select("star", "gender", F.col("good").alias("good_movies"))


def top_stars(credits: DataFrame, ratings: DataFrame, type_: str | None = THEATRICAL, k: int | None = None,
              genders=("MALE", "FEMALE"), out: str = "rank", count_name: str = "good_movies") -> DataFrame:
    """Stars ranked per gender by good joined rows, stars with none included with 0.

    Without ``k`` every star gets a dense rank within its gender (a global
    numbering, not one window per gender). With ``k`` only the top ``k`` per
    gender are kept, cut per partition before the shuffle.
    """
    sq = star_quality(credits.filter(F.col("gender").isin(*genders)), ratings, type_)
    sq = sq.select("gender", "star", F.col("good").alias(count_name))
    order = [F.col("gender"), F.col(count_name).desc(), F.col("star")]
    if k is None:
        return with_position(sq, order, out=out, within="gender")
    return top_k_per_group(sq, k, "gender", [F.col(count_name).desc(), F.col("star")], out=out)


def star_counts_union(credits: DataFrame, ratings: DataFrame, type_: str | None = THEATRICAL) -> DataFrame:
    """Good-movie counts plus a zero row per (star, gender) with a bad joined row (a bag)."""
    sq = star_quality(credits, ratings, type_, keep_unrated=False)
    good = sq.filter(F.col("good") > 0).select("star", "gender", F.col("good").alias("count"))
    bad = sq.filter(F.col("bad") > 0).select("star", "gender", F.lit(0).cast("long").alias("count"))
    return good.unionByName(bad)


def title_catalog(credits: DataFrame, ratings: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One row per title and type found in either table, with its own rating, cast size, leading star and rated episodes.

    Both tables go through one aggregation by title, so titles that only one of
    them knows stay, and null years and numbers equal each other. The latest
    rating without an episode counts as the title's own; the leading star has
    the smallest billing, ties to the smaller name.
    """
    key = [*KEY, "type"]
    rows = credits.select(*key, "star", "billing").unionByName(
        ratings.select(*key, "episode", "votes", "score", order_col), allowMissingColumns=True)
    own = F.max_by(F.struct("votes", "score"), F.when(F.isnull("episode"), F.col(order_col)))
    lead = F.min(F.when(F.isnotnull("billing"), F.struct("billing", "star")))
    return (rows.groupBy(*key)
            .agg(own.alias("_own"), F.count_distinct("star").alias("stars"), lead.alias("_lead"),
                 F.count_distinct("episode").alias("rated_episodes"))
            .select(*key, "_own.votes", "_own.score", "stars", F.col("_lead.star").alias("lead_star"), "rated_episodes"))


def series_average(ratings: DataFrame, key=KEY, sep: str = "#") -> DataFrame:
    """Unweighted mean episode score per TV series (null scores ignored)."""
    eps = filter_titles(ratings, "TV_SERIES", require_episode=True)
    return (eps.groupBy(*key).agg(F.count("score").alias("episodes"), F.avg("score").alias("mean_score"))
            .withColumn("series", title_key(sep=sep))
            .select("series", *key, "episodes", "mean_score"))


def series_best_episode(ratings: DataFrame, key=KEY, sep: str = "#") -> DataFrame:
    """Best episode (ties to the smallest name), its score and the mean, per TV series."""
    eps = filter_titles(ratings, "TV_SERIES", require_episode=True).filter(F.col("score").isNotNull())
    best = F.min(F.struct((-F.col("score")).alias("neg"), F.col("episode").alias("episode")))
    return (eps.groupBy(*key).agg(best.alias("_b"), F.avg("score").alias("mean_score"))
            .select(title_key(sep=sep).alias("series"), F.col("_b.episode").alias("best_episode"),
                    (-F.col("_b.neg")).alias("best_score"), "mean_score"))
