"""Quality rules: text statistics, and robust outliers among them per language and source.

Two rules reject a document. The base rule looks at the document alone: too
few words, or too many words inside repeated passages. The second compares
documents of the same language and source: their transformed statistics get a
robust centre and covariance (minimum covariance determinant), and a document
far from the centre by Mahalanobis distance goes. Every group leans a little on its
language, and every language on the whole table; the fewer documents, the more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import map_batches, read_table, stored
from quarry.llm.words import chunks, find_words, hash_ranges, inner_windows, mix, sums_by_text

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Pseudo-words that pull the ratios of short texts towards ordinary prose.
PRIOR_WORDS = 100
PRIOR_WORD_CHARS = 5
#: Half-width below which differences of a statistic are never unusual, in log units.
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.3, "capitals": 0.4, "repeats": 0.5}
FEATURES = list(LEAST_SPREAD)
#: Share of a group's documents that fit its centre and covariance.
CORE = 0.75
STEPS = 3
#: A wider group's centre and covariance count as so many documents in those of each group.
PRIOR_CENTRE, PRIOR_COVARIANCE = 5, 50
#: Stands for the group of all documents.
WHOLE = 0
#: Squared distance that one clean document in millions exceeds.
MAX_DISTANCE = 50.0

_STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long"


def repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for every text of a column (null: no words)."""
    words = find_words(texts)
    data, bounds = words.data, words.bounds
    n = len(bounds) - 1
    space = (data == 32) | ((data >= 9) & (data <= 13))
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))

    # Lines: the pieces between line feeds, each text starting a new one.
    cut = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], np.flatnonzero(data == 10) + 1]))
    cut = cut[cut < len(data)]
    stop = np.append(cut[1:], len(data)).astype(np.int64)
    stop = stop - (data[stop - 1] == 10) if len(stop) else stop
    worded = np.searchsorted(words.start, stop) > np.searchsorted(words.start, cut)
    cut, stop = cut[worded], stop[worded]
    owner = np.searchsorted(bounds, cut, "right") - 1
    keys = mix(hash_ranges(data, cut, stop) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False

    # Words inside five-word windows that the text holds more than once.
    runs, at = inner_windows(words, words.hashes(lower=False), WINDOW)
    own = words.owner()[at].astype(np.uint64)
    twice = at[repeats(mix(runs + own * np.uint64(0x9E3779B97F4A7C15)))]
    edge = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + WINDOW, -1)
    return {
        "n_words": np.diff(words.first),
        "word_chars": sums_by_text(~space & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": sums_by_text(symbol, bounds),
        "n_dup_lines": np.bincount(owner[later], minlength=n),
        "n_repeat_words": sums_by_text(np.cumsum(edge)[:-1] > 0, words.first),
        "n_capitals": sums_by_text((data >= 65) & (data <= 90), bounds),
    }


def _add_statistics(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in chunks(batch, "text"):
        stats = text_statistics(part.column("text"))
        kept = [(c, part.column(c)) for c in part.schema.names if c != "text"]
        yield pa.RecordBatch.from_pydict(dict(kept) | {k: pa.array(v, pa.int64()) for k, v in stats.items()})


def _log_percent(part: str, whole: str, prior: int) -> Column:
    return F.log1p(100 * F.col(part) / (F.col(whole) + F.lit(prior)))


def _features() -> dict[str, Column]:
    k, chars = PRIOR_WORDS, PRIOR_WORDS * PRIOR_WORD_CHARS
    return {
        "word_length": F.log((F.col("word_chars") + F.lit(chars)) / (F.col("n_words") + F.lit(k))),
        "symbols": _log_percent("n_symbols", "n_words", k),
        "capitals": _log_percent("n_capitals", "word_chars", chars),
        "repeats": _log_percent("n_repeat_words", "n_words", k),
    }


_PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
_SHAPE = "grp long, centre array<double>, inverse array<double>"


def _sums() -> list[Column]:
    x = [F.col(f) for f in FEATURES]
    return [F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(f"s{i}") for i, c in enumerate(x)),
            *(F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in _PAIRS)]


def _fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group, from its sums."""
    d = len(FEATURES)
    floor = np.diag([LEAST_SPREAD[f] ** 2 for f in FEATURES])
    for frame in frames:
        n = frame["n"].to_numpy(float)
        centre = frame[[f"s{i}" for i in range(d)]].to_numpy(float) / n[:, None]
        cov = np.empty((len(frame), d, d))
        for i, j in _PAIRS:
            cov[:, i, j] = cov[:, j, i] = frame[f"p{i}_{j}"] / n - centre[:, i] * centre[:, j]
        inverse = np.linalg.inv(cov + floor) if len(frame) else cov
        yield pd.DataFrame({"grp": frame["grp"], "centre": list(centre), "inverse": list(inverse.reshape(-1, d * d))})


def _distance() -> Column:
    d = len(FEATURES)
    x = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    return sum((x[i] * x[j] * F.col("inverse")[i * d + j] for i in range(d) for j in range(d)), F.lit(0.0))


def robust_shapes(stats: DataFrame, medians: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates: one (grp, centre, inverse) row for each group in ``medians``.

    Starts from medians and repeats the concentration step: keep the
    ``CORE`` share of each group nearest to its centre, and take centre and
    covariance of those. Every step is a grouped aggregation with partial sums,
    so a group may hold any share of the rows.
    """
    d = len(FEATURES)
    spread = [1 / LEAST_SPREAD[f] ** 2 if i == j else 0.0 for i, f in enumerate(FEATURES) for j in range(d)]
    shapes = medians.select("grp", F.col("middle").alias("centre"), F.array(*map(F.lit, spread)).alias("inverse"))
    for _ in range(STEPS):
        shapes = stored(shapes, "quality-shapes")
        placed = stats.join(shapes, "grp").select("grp", *FEATURES, _distance().alias("distance"))
        # Stored, the limits have a known size: while they are few, they go to the rows and no group moves.
        limits = stored(placed.groupBy("grp").agg(F.percentile_approx("distance", CORE).alias("limit")),
                        "quality-limits")
        core = placed.join(limits, "grp").filter(F.col("distance") <= F.col("limit"))
        shapes = core.groupBy("grp").agg(*_sums()).mapInPandas(_fit, _SHAPE)
    return stored(shapes, "quality-shapes")


def _blend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and covariance of each group between its own and those of the wider group, by number of documents."""
    d = len(FEATURES)
    for frame in frames:
        if not len(frame):
            continue
        own = frame["centre"].notna().to_numpy()
        n = np.where(own, frame["n"].fillna(0), 0).astype(float)

        def values(name: str, frame: pd.DataFrame = frame, own: np.ndarray = own) -> np.ndarray:
            return np.stack(frame[name].where(own, frame[f"wide_{name}"]))

        share = (n / (n + PRIOR_CENTRE))[:, None]
        centre = share * values("centre") + (1 - share) * np.stack(frame["wide_centre"])
        share = (n / (n + PRIOR_COVARIANCE))[:, None, None]
        spread, wide = (np.linalg.inv(x.reshape(-1, d, d)) for x in (values("inverse"), np.stack(frame["wide_inverse"])))
        inverse = np.linalg.inv(share * spread + (1 - share) * wide)
        yield pd.DataFrame({"grp": frame["grp"], "centre": list(centre), "inverse": list(inverse.reshape(-1, d * d))})


def _leaning(groups: DataFrame, known: DataFrame, wider: DataFrame) -> DataFrame:
    """(grp, centre, inverse) of all ``groups`` (grp, wider), each leaning on the wider group's."""
    above = wider.select(F.col("grp").alias("wider"), F.col("centre").alias("wide_centre"),
                         F.col("inverse").alias("wide_inverse"))
    return (groups.join(above, "wider").join(known, "grp", "left")
            .select("grp", "n", "centre", "inverse", "wide_centre", "wide_inverse").mapInPandas(_blend, _SHAPE))


def group_shapes(stats: DataFrame) -> DataFrame:
    """Centre and inverse covariance for every group of ``stats``, however small: (grp, centre, inverse).

    Estimates come from documents that pass the base rule. Each group's are drawn
    towards its language's, and a language's towards those of the whole table.
    """
    passed = stats.filter(~F.col("base_failed")).select(
        F.explode(F.array("grp", "language", F.lit(WHOLE).cast("long"))).alias("grp"), *FEATURES)
    medians = stored(passed.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.percentile_approx(f, 0.5) for f in FEATURES)).alias("middle")),
        "quality-medians")
    shapes = robust_shapes(passed, medians)
    known = medians.select("grp", "n").join(shapes, "grp")
    groups = stored(stats.select("grp", F.col("language").alias("wider")).distinct(), "quality-groups")
    languages = groups.select(F.col("wider").alias("grp"), F.lit(WHOLE).cast("long").alias("wider")).distinct()
    languages = _leaning(languages, known, shapes.filter(F.col("grp") == WHOLE))
    return stored(_leaning(groups, known, languages), "quality-shapes")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: one row for each row of ``docs``.

    Needs doc_id, text, lang and source; other columns are ignored. A null text
    has no words and fails the base rule. Null languages and sources form
    groups of their own.
    """
    group = F.xxhash64(F.isnull("lang"), "lang", F.isnull("source"), "source")
    language = F.xxhash64(F.isnull("lang"), "lang")
    stats = map_batches(docs.select("doc_id", group.alias("grp"), language.alias("language"), "text"), _add_statistics,
                        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, grp long, language long, {_STATS}")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = stored(stats.withColumn("base_failed", failed).withColumns(_features()), "quality-statistics")
    return (stats.join(group_shapes(stats), "grp", "left")
            .withColumn("distance", _distance())
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
            .drop("grp", "language", "centre", "inverse", *FEATURES))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics and verdict of every document of the ``documents`` table."""
    return judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
