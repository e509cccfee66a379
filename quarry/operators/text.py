"""Text operators: tokens, word and n-gram counts, corpus-wide n-gram sequences,
token statistics, count merging and sketches.

All counting is ``groupBy().count()`` with map-side partial aggregation, so a
hot word (``de``, ``the``) is combined before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ngrams_of, space_tokens, words
from quarry.operators.ordering import ROWS_PER_BUCKET, top_k, with_offsets


def tokenize(df: DataFrame, col: str, out: str = "word", keep=()) -> DataFrame:
    """One row per word of ``col`` (lower-cased letter runs), keeping columns ``keep``."""
    return df.select(*keep, F.explode(words(col)).alias(out))


def word_count(df: DataFrame, col: str, out: str = "word") -> DataFrame:
    """Count letter-run words: ``word, count``."""
    return tokenize(df, col, out).groupBy(out).agg(F.count(F.lit(1)).alias("count"))


def space_word_count(df: DataFrame, col: str, keep_trailing: bool = True, out: str = "token") -> DataFrame:
    """Count tokens split at single spaces; case, punctuation and empty tokens are kept."""
    return (df.select(F.explode(space_tokens(col, keep_trailing)).alias(out))
            .groupBy(out).agg(F.count(F.lit(1)).alias("count")))


def ngrams_within(df: DataFrame, col: str, n: int = 2, out: str = "ngram") -> DataFrame:
    """Every run of ``n`` words inside one row's text; none spans two rows.

    The token array is projected first, so the tokenizer runs once per row
    rather than once per n-gram inside the array lambda.
    """
    toks = df.select(words(col).alias("_tokens"))
    return toks.select(F.explode(ngrams_of("_tokens", n)).alias(out))


def ngram_count_within(df: DataFrame, col: str, n: int = 2, out: str = "ngram") -> DataFrame:
    return ngrams_within(df, col, n, out).groupBy(out).agg(F.count(F.lit(1)).alias("count"))


def corpus_words(df: DataFrame, col: str, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                 keep=()) -> DataFrame:
    """Treat the rows, in ``order_col`` order, as one word sequence.

    Returns ``order_col, tokens, size, start`` (plus ``keep``) where ``start``
    is the 0-based position of the row's first word in the whole sequence.
    """
    toks = df.select(order_col, *keep, words(col).alias("tokens")).withColumn("size", F.size("tokens"))
    return with_offsets(toks, order_col, "size", out="start", rows_per_bucket=rows_per_bucket)


def sequence_ngrams(seq: DataFrame, n: int = 2, out: str = "ngram", doc: str | None = None) -> DataFrame:
    """Every run of ``n`` consecutive words of a ``corpus_words`` sequence, crossing rows.

    Returns ``pos`` (1-based position of the first word) and ``out``. N-grams
    inside a row come straight from its token array. The at most ``n - 1``
    n-grams that start in a row and run past its end need only "edge" words:
    the first and last ``n - 1`` words of every row (a following row shorter
    than ``n - 1`` words is entirely edge words). Those are joined on their
    global position, so whole rows are never shuffled for the lookahead.
    With ``doc``, an n-gram whose words come from different documents is
    dropped, so n-grams cross line breaks but not documents.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    inner = (seq.select("start", F.posexplode(ngrams_of("tokens", n)).alias("i", out))
             .select((F.col("start") + F.col("i") + 1).alias("pos"), out))
    if n == 1:
        return inner
    live = seq.filter(F.col("size") > 0)
    size, m = F.col("size"), n - 1
    edge_idx = F.array_distinct(F.concat(F.sequence(F.lit(0), F.least(F.lit(m - 1), size - 1)),
                                         F.sequence(F.greatest(F.lit(0), size - m), size - 1)))
    doc_col = F.col(doc) if doc else F.lit(0)
    edge = (live.select("start", "tokens", doc_col.alias("_doc"), F.explode(edge_idx).alias("i"))
            .select((F.col("start") + F.col("i")).alias("g"), F.element_at("tokens", F.col("i") + 1).alias("w"),
                    "_doc"))
    tail_starts = F.sequence(F.greatest(F.lit(0), size - m), size - 1)
    requests = (live.select("start", F.explode(tail_starts).alias("i"))
                .select((F.col("start") + F.col("i")).alias("g0"))
                .select("g0", F.explode(F.sequence(F.lit(0), F.lit(m))).alias("j"))
                .withColumn("g", F.col("g0") + F.col("j")))
    crossing = (requests.join(edge, "g")
                .groupBy("g0").agg(F.array_sort(F.collect_list(F.struct("j", "w"))).alias("parts"),
                                   F.count_distinct("_doc").alias("_docs"))
                .filter((F.size("parts") == n) & (F.col("_docs") == 1))
                .select((F.col("g0") + 1).alias("pos"),
                        F.array_join(F.transform("parts", lambda p: p["w"]), " ").alias(out)))
    return inner.unionByName(crossing)


def extract_ngrams(df: DataFrame, col: str, order_by: str, n: int = 2, doc: str | None = None,
                   limit: int | None = None, out: str = "ngram") -> DataFrame:
    """Every run of ``n`` consecutive words of the rows in ``order_by`` order: ``pos, ngram``.

    N-grams cross line breaks: ``T`` words give ``max(T - n + 1, 0)`` rows.
    With ``doc`` they stay inside a document (rows ordered by document, then
    ``order_by``). ``limit`` keeps the first ``limit`` n-grams.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    order = order_by
    if doc is not None:
        from quarry.operators.ordering import with_position

        df = with_position(df.select(doc, order_by, col), [F.col(doc), F.col(order_by)], out="_ord")
        order = "_ord"
    seq = corpus_words(df, col, order, keep=(doc,) if doc else ())
    grams = sequence_ngrams(seq, n, out, doc=doc)
    if limit is not None and limit > 0:
        grams = grams.orderBy("pos").limit(limit)
    return grams


def ngram_count(df: DataFrame, col: str, order_by: str, n: int = 2, doc: str | None = None,
                k: int | None = None) -> DataFrame:
    """Counts of ``extract_ngrams``; with ``k`` only the ``k`` most frequent (``rank, ngram, count``)."""
    counts = count_values(extract_ngrams(df, col, order_by, n, doc), "ngram")
    return counts if k is None else top_counts(counts, "ngram", k)


def count_values(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col``: ``col, count``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def top_counts(counts: DataFrame, key: str, k: int, count: str = "count", out: str = "rank") -> DataFrame:
    """The ``k`` most frequent keys, ties to the smaller key: ``rank, key, count``."""
    res = top_k(counts, k, [F.col(count).desc(), F.col(key).asc()], out=out)
    return res.select(F.col(out).cast("int").alias(out), key, count)


def token_stats(seq: DataFrame, orders=(1, 2, 3)) -> DataFrame:
    """Total and distinct n-grams of a ``corpus_words`` sequence for each order ``n``.

    All orders go through one aggregation: the distinct count is planned as a
    partial aggregate on ``(n, ngram)`` followed by a count per ``n``.
    """
    grams = None
    for n in orders:
        part = sequence_ngrams(seq, n).select(F.lit(n).cast("int").alias("n"), "ngram")
        grams = part if grams is None else grams.unionByName(part)
    return grams.groupBy("n").agg(F.count(F.lit(1)).alias("total"), F.count_distinct("ngram").alias("distinct"))


def merge_counts(*tables: DataFrame, key: str = "word", count: str = "count", weights=None) -> DataFrame:
    """Sum weighted counts per key across count tables, skipping null keys and counts."""
    weights = weights or [1] * len(tables)
    parts = [t.select(F.col(key), (F.col(count) * w).alias(count)).dropna() for t, w in zip(tables, weights)]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy(key).agg(F.sum(count).cast("long").alias(count))


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, out: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values (relative std. error ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


# ---------------------------------------------------------------------------
# Frequent items from bounded memory: a mergeable Misra-Gries summary.
# ---------------------------------------------------------------------------


def frequent_items(df: DataFrame, col: str, phi: float = 0.01, error: float = 0.001, out: str = "item") -> DataFrame:
    """Items with count at least ``phi * N`` from Spark's bounded-memory frequent-items sketch.

    For every item the estimate ``e`` satisfies ``c <= e <= c + error * N``;
    reported are the items with ``e >= phi * N``. The sketch tracks up to
    ``8 / error`` items, within its guaranteed error of 3.5 / tracked. Null
    items do not count.
    """
    tracked, k = math.ceil(8 / error), math.ceil(1 / phi) + 1
    sketch = F.expr(f"approx_top_k(_item, {k}, {tracked})")
    return (df.select(F.col(col).cast("string").alias("_item")).filter(F.col("_item").isNotNull())
            .agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_top"))
            .select("_n", F.explode("_top").alias("_t")).filter(F.col("_t.count") >= phi * F.col("_n"))
            .select(F.col("_t.item").alias(out), F.col("_t.count").cast("long").alias("estimate")))
