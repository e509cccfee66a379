"""Removing passages that other documents hold too, by sliding runs of sentences.

Every run of consecutive sentences that is long enough gets a hash. Of all
places where the same run stands, the first (lowest doc_id, then earliest)
keeps it; everywhere else the sentences of the run are cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import free_prefix, map_batches, read_table, stored
from quarry.llm.words import Words, chunks, find_words, hash_ranges

#: A run of sentences goes on until it has this many words.
RUN_WORDS = 25
#: One sentence counts as a run only from this length on.
LONE_WORDS = 50

_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True


def sentences(words: Words) -> np.ndarray:
    """The first word of every sentence: after ``.``, ``!``, ``?``, a line feed, or where a text starts."""
    n = len(words.start)
    if not n:
        return np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    first = np.ones(n, bool)
    first[1:] = _STOPS[words.data[words.end[:-1] - 1]] | (lines[words.start[1:]] > lines[words.end[:-1]])
    first[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.flatnonzero(first)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Hash of the run that starts at each sentence: document, first sentence, number of sentences."""
    for part in chunks(batch, "text"):
        words = find_words(part.column("text"))
        start = sentences(words)
        stops = np.append(start, len(words.start))
        owner = np.searchsorted(words.first, start, "right") - 1
        # The run ends with the sentence that brings it to RUN_WORDS words, and has two sentences or a long one.
        last = np.searchsorted(stops, start + RUN_WORDS, "left")
        alone = last == np.arange(len(start)) + 1
        last += alone & (np.diff(stops) < LONE_WORDS)
        reached = last <= len(start)
        last = np.minimum(last, len(start))
        fits = reached & (stops[last] <= words.first[owner + 1])
        at = np.flatnonzero(fits)
        # A long sentence also makes a run with the next one, which may be too short for a run of its own.
        more = fits & (last == np.arange(len(start)) + 1) & (last < len(start))
        more = np.flatnonzero(more & (stops[np.minimum(last + 1, len(start))] <= words.first[owner + 1]))
        at, last = np.concatenate([at, more]), np.concatenate([last[at], last[more] + 1])
        order = np.lexsort((last, at))
        at, last = at[order], last[order]
        start, owner = start[at], owner[at]
        hashes = hash_ranges(words.hashes(), start, stops[last])
        first_of_text = np.searchsorted(stops, words.first[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), part.column("doc_id").take(pa.array(owner)),
             pa.array((at - first_of_text[owner]).astype(np.int32)), pa.array((last - at).astype(np.int32))],
            ["run", "doc_id", "sentence", "n"])


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Drop the sentences that the last column lists from each text, with the white space behind them."""
    names = batch.schema.names
    text_at, runs_at = names.index("text"), len(names) - 1
    texts, removed = [], []
    for i, runs in enumerate(batch.column(runs_at)):
        text = batch.column(text_at).slice(i, 1)
        if not runs.is_valid or not len(runs):
            texts.append(text[0].as_py())
            removed.append(0)
            continue
        words = find_words(text)
        start = sentences(words)
        gone = np.zeros(len(start) + 1, np.int64)
        for run in runs.as_py():
            gone[run["sentence"]] += 1
            gone[run["sentence"] + run["n"]] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        bounds = np.append(words.start[start], len(words.data))
        bounds[0] = 0
        raw = words.data.tobytes()
        texts.append(b"".join(raw[bounds[k]:bounds[k + 1]] for k in np.flatnonzero(~gone)).decode())
        removed.append(int(gone.sum()))
    columns = [pa.array(texts, pa.string()) if i == text_at else c for i, c in enumerate(batch.columns) if i != runs_at]
    yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())],
                                     [*names[:-1], "removed_sentences"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut, and ``removed_sentences``: how many sentences went.

    Needs doc_id and text; every row stays, with all its columns, and ``n_chars``
    is counted again if there is one. A text made of repeated passages alone
    becomes empty; a null text stays null. Rows of one doc_id count as one
    document: none of them loses a passage to another. A null doc_id is such a
    document too, and comes first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.drop("removed_sentences")
    own = free_prefix(docs, "repeated")
    runs = map_batches(docs.select("doc_id", "text"), _runs, f"run long, doc_id {kind}, sentence int, n int")
    runs = stored(runs, "sentence-runs")
    place = F.struct("doc_id", "sentence")
    firsts = (runs.groupBy("run").agg(F.min(place).alias("kept_at"), F.count(F.lit(1)).alias("times"))
              .filter(F.col("times") > 1).select(F.col("run").alias("repeated"), "kept_at"))
    # Read from storage, they meet the runs in a join of its own, where Spark can split a very common run.
    firsts = stored(firsts, "repeated-runs")
    gone = (runs.join(firsts, F.col("run") == F.col("repeated")).filter(~place.eqNullSafe(F.col("kept_at")))
            .groupBy(F.col("doc_id").alias(f"{own}_id")).agg(F.collect_set(F.struct("sentence", "n")).alias(f"{own}_runs")))
    joined = docs.join(gone, F.col("doc_id").eqNullSafe(F.col(f"{own}_id")), "left").drop(f"{own}_id")
    out = map_batches(joined, _cut, docs.schema.add("removed_sentences", "long"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without passages that earlier documents hold."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
