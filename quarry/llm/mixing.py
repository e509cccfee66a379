"""Mixing sources to target weights.

The words of each source, taken in a fixed order of its documents, are packed
into blocks of equal length. The mix is a list of output shards. For every
shard, multinomial draws say how many of its slots each source fills; the n-th
slot of a source maps to one of its blocks through a pseudorandom permutation,
and a join by block number brings the documents in. A source that gives more
than it has goes through all of its blocks again.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import free_prefix, map_batches, read_table, stored
from quarry.llm.words import mix

WEIGHTS = (5, 2, 1)
#: The mix holds this share of all words.
TOTAL_SHARE = 1.5
#: A source gives its words at most this many times.
MAX_REPEATS = 2
BLOCK_WORDS = 256
SHARD_SLOTS = 1 << 17
SEED = 20_240
#: Documents whose sizes are summed in one window.
ROWS_PER_RANGE = 20_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """The number of words of a text column (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
              max_repeats: int = MAX_REPEATS) -> list[float]:
    """The target of each source: a weighted share of the mix, at most ``max_repeats`` times its size.

    What a full source cannot take goes to the others by weight, again and
    again until no target is above its limit.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    left, open_ = total_share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if weight[i] * unit > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else weight[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def _drawn(left: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    """A multinomial draw of ``size`` slots by what the sources have left, none giving more than that."""
    drawn = np.minimum(random.multinomial(size, left / left.sum()), left)
    while short := size - int(drawn.sum()):
        rest = left - drawn
        drawn += np.minimum(random.multinomial(short, rest / rest.sum()), rest)
    return drawn


def draw_shard(shard: int, slots: np.ndarray, per_shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first slot of each source in an output shard, and how many slots it fills there.

    All shards are halved again and again, each half getting a multinomial draw
    of the slots, until the shard is alone. So shards can be drawn one by one in
    different tasks, and together they place every slot once.
    """
    first, left = np.zeros(len(slots), np.int64), np.asarray(slots, np.int64)
    start, end = 0, -(-int(left.sum()) // per_shard)
    while end - start > 1:
        middle = (start + end) // 2
        lower = _drawn(left, (middle - start) * per_shard, np.random.default_rng((seed, start, end)))
        if shard < middle:
            left, end = lower, middle
        else:
            first, left, start = first + lower, left - lower, middle
    return first, left


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1`` for each key, at ``index``.

    A four-round Feistel network over the next even number of bits; values
    that land outside the range go through it again until they are inside.
    """
    half = np.array([max(1, (int(s) - 1).bit_length() + 1 >> 1) for s in np.unique(size)], np.uint64)
    half = half[np.searchsorted(np.unique(size), size)]
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, at = index.astype(np.uint64), np.arange(len(index))
    while len(at):
        x, h, m = out[at], half[at], mask[at]
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + key[at] * np.uint64(8) + np.uint64(turn)) & m)
        out[at] = left << h | right
        at = at[out[at] >= size[at].astype(np.uint64)]
    return out.astype(np.int64)


def _slots_needed(size: int, target: int) -> int:
    if not size:
        return 0
    passes, rest = divmod(target, size)
    return passes * math.ceil(size / BLOCK_WORDS) + math.ceil(rest / BLOCK_WORDS)


def _filled_slots(sizes: list[int], targets: list[int], per_shard: int, seed: int):
    """The slots of each output shard: their source's pass and block, and how many words they take."""
    needed = np.array([_slots_needed(s, t) for s, t in zip(sizes, targets, strict=True)], np.int64)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (shard for frame in frames for shard in frame["id"].tolist()):
            first, n = draw_shard(shard, needed, per_shard, seed)
            source = np.repeat(np.arange(len(n)), n)
            slot = np.arange(len(source)) + np.repeat(first - np.cumsum(n) + n, n)
            size, target = (np.array(x, np.int64)[source] for x in (sizes, targets))
            whole = size // BLOCK_WORDS
            blocks = -(-size // BLOCK_WORDS)
            turn, at = slot // blocks, slot % blocks
            inner = at < whole  # the short last block of a source ends each pass
            block = at.copy()
            key = mix(np.uint64(seed) + (source.astype(np.uint64) << np.uint64(20)) + turn.astype(np.uint64))
            block[inner] = permuted(at[inner], whole[inner], key[inner])
            before = turn * size + at * BLOCK_WORDS
            words = np.minimum(np.where(inner, BLOCK_WORDS, size - whole * BLOCK_WORDS), target - before)
            yield pd.DataFrame({"shard": shard, "source_no": source, "slot": slot, "pass": turn, "block": block, "words": words})

    return run, int(needed.sum())


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, size and ``start``: the words of the same source before each document.

    Documents are in order of a hash of their doc_id, then doc_id. Sums run
    within hash ranges and over the ranges of a source, so a source may hold
    any share of the rows. ``copy`` numbers rows of one doc_id in a source.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    ranges = max(1, math.ceil(sized.count() / ROWS_PER_RANGE))
    cut = sized.withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)))
    totals = cut.groupBy("source", "range").agg(F.sum("size").alias("n"))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("s"), F.col("range").alias("r"),
                           F.coalesce(F.sum("n").over(by_range), F.lit(0)).alias("range_start"))
    inner = Window.partitionBy("source", "range").orderBy("doc_id", "size")
    rows = cut.withColumns({
        "before": F.coalesce(F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "copy": F.row_number().over(Window.partitionBy("source", "range", "doc_id").orderBy("size"))})
    return (rows.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .select("doc_id", "copy", "source", "size", (F.col("range_start") + F.col("before")).alias("start")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeats: int = MAX_REPEATS, shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> DataFrame:
    """The mix as pieces of documents, and every document at least once.

    Needs doc_id, source and text. Sources get the weights in order of their
    names, a null source last; the table of sources (one row each) is held by
    the driver. A row says that slot ``slot`` of ``shard`` takes ``taken``
    words of a document from word ``from_word`` on, in the source's pass
    ``pass``; documents that the mix leaves out, and those without words, have
    one row with null slot and 0 taken. Each source's taken words sum up to its
    target, rounded down; no word is taken more than ``max_repeats`` times. The
    same rows and seed give the same mix.
    """
    spark = docs.sparkSession
    rows = stored(measured(docs), "measured-documents")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = share_out(sizes, weights, total_share, max_repeats)
    table = spark.createDataFrame(
        [(i, r["source"], r["size"], t, int(t)) for i, (r, t) in enumerate(zip(sources, targets, strict=True))],
        f"source_no long, name {docs.schema['source'].dataType.simpleString()}, source_size long, target double, "
        "target_words long")
    fill, total = _filled_slots(sizes, [int(t) for t in targets], shard_slots, seed)
    slots = spark.range(-(-total // shard_slots)).mapInPandas(
        fill, "shard long, source_no long, slot long, pass long, block long, words long")
    # A document has a piece in every block that it reaches into.
    first, last = F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(start + size - 1) div {BLOCK_WORDS}")
    pieces = (rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
              .withColumn("from_word", F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("start")))
              .withColumn("at", F.greatest(F.lit(0), F.col("start") - F.col("block") * BLOCK_WORDS))
              .withColumn("n", F.least(F.lit(BLOCK_WORDS) - F.col("at"), F.col("size") - F.col("from_word"))))
    taken = F.greatest(F.lit(0), F.least("n", F.coalesce("words", F.lit(0)) - F.col("at")))
    # Spark cannot tell how many slots there will be, and would take them for few enough to broadcast.
    return (pieces.join(slots.hint("merge"), ["source_no", "block"], "left")
            .select("doc_id", "copy", "source", "size", "source_size", "target", "start", "shard", "slot", "pass",
                    "from_word", F.when(F.col("size") > 0, taken).otherwise(0).alias("taken")))


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Replace each text by the words that a pass takes, with the space after them; the last two columns say which."""
    word = re.compile(WORD).finditer
    at = batch.schema.names.index("text")
    texts = []
    for text, size, runs in zip(*(batch.column(i).to_pylist() for i in (at, -2, -1)), strict=True):
        runs = sorted((r["from_word"], r["taken"]) for r in runs)
        if sum(n for _, n in runs) < size:
            starts = [m.start() for m in word(text)] + [len(text)]
            starts[0] = 0
            text = "".join(text[starts[a]:starts[a + n]] for a, n in runs)
        texts.append(text)
    columns = [pa.array(texts) if i == at else c for i, c in enumerate(batch.columns[:-2])]
    yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-2])


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix as documents: a row for each pass over its source in which a document gives words.

    All columns of ``docs`` stay; the text is cut to the words taken, which is
    the whole text unless a block at its edge was left out. ``how`` is passed on
    to :func:`mix_sources`. A column ``n_chars`` is counted again.
    """
    own = free_prefix(docs, "taken")
    taken = (mix_sources(docs, **how).filter(F.col("taken") > 0)
             .groupBy(F.col("doc_id").alias(f"{own}_id"), F.col("source").alias(f"{own}_source"),
                      F.col("copy").alias(f"{own}_copy"), F.col("size").alias(f"{own}_size"), "pass")
             .agg(F.collect_list(F.struct("from_word", "taken")).alias(f"{own}_runs")).drop("pass"))
    copies = Window.partitionBy("source", "doc_id").orderBy(word_count())
    numbered = docs.withColumn(f"{own}_row", F.row_number().over(copies))
    joined = numbered.join(
        taken, F.col("doc_id").eqNullSafe(F.col(f"{own}_id")) & F.col("source").eqNullSafe(F.col(f"{own}_source"))
        & (F.col(f"{own}_row") == F.col(f"{own}_copy")))
    out = map_batches(joined.select(*docs.columns, f"{own}_size", f"{own}_runs"), _cut, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document of the ``documents`` table, and the output shards they go to."""
    keys = ["doc_id", "copy", "source", "start", "size", "source_size", "target"]
    return (mix_sources(read_table(spark, folder, "documents")).groupBy(*keys)
            .agg(F.sum("taken").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "shards"))
