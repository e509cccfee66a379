"""How corpus filters overlap: what each removes, whatever order they run in.

Five filters judge every document; one of them, on copies, needs the whole corpus.
Documents are read as a stream. For each text, state keeps the row with the smallest
doc_id, which is the original. When one with a smaller id arrives, the former
original is taken back from the counters of its part and counted as a copy. The
counters hold the number of documents for each set of failed filters, and all 120
orders of the filters follow from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.llm.tables import map_batches, read_table
from quarry.llm.words import chunks, find_words, sums_by_text
from quarry.session import new_output_dir, path_kind
from quarry.streaming.feed import read_records

#: A: few words, B: few different words, C: many capitals, D: unusual characters, E: a copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
UNUSUAL = b"#$%&*|"
_COPY = 1 << FILTERS.index("E")
_LAST_ID = (1 << 63) - 1
#: One entry of state holds about this many texts, as calling Python for each text would take most of the time.
TEXTS_PER_STATE = 256
#: The documents table is read in about this many micro-batches.
BATCHES = 4

_CAPITAL, _UNUSUAL = np.zeros((2, 256), bool)
_CAPITAL[65:91] = True
_UNUSUAL[list(UNUSUAL)] = True
_COUNTED = ["part", "failed", "good", "toxic"]
_ROW = ["digest", "doc_id", *_COUNTED]


def _judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The failed filters of each text but E, one bit a filter, and a digest of the text."""
    for piece in chunks(batch, "text"):
        words = find_words(piece.column("text"))
        count = np.diff(words.first)
        # Words of one text share the upper bits, so that one sort brings equal words of a text together.
        bits = np.uint64(max(1, len(count).bit_length()))
        keys = np.sort((words.owner().astype(np.uint64) << (np.uint64(64) - bits)) | (words.hashes(lower=False) >> bits))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        distinct = sums_by_text(new, words.first)
        points = sums_by_text((words.data & 0xC0) != 0x80, words.bounds)
        failed = ((count < LEAST_WORDS) | (100 * distinct < LEAST_DISTINCT_PERCENT * count) << 1
                  | (100 * sums_by_text(_CAPITAL[words.data], words.bounds) > MOST_CAPITALS_PERCENT * points) << 2
                  | (sums_by_text(_UNUSUAL[words.data], words.bounds) > 0) << 3)
        raw = memoryview(np.ascontiguousarray(words.data))
        digests = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), piece.column("part"), pa.array(failed.astype(np.int32)), pa.array(digests, pa.binary())],
            ["doc_id", "part", "failed", "digest"])


def _combine(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Of the rows of one text, keep the first; the others are copies and only counted, however many they are."""
    table = pa.table(batch).sort_by([(c, "ascending") for c in ("digest", "doc_id", *_COUNTED)])
    digest = table.column("digest").combine_chunks()
    first = np.ones(len(digest), bool)
    first[1:] = pc.not_equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False)
    copies = (table.filter(pa.array(~first)).group_by(["digest", *_COUNTED]).aggregate([("doc_id", "count")])
              .rename_columns({"doc_id_count": "copies"}))
    originals = table.filter(pa.array(first)).append_column("copies", pa.array(np.zeros(first.sum(), np.int64)))
    copies = copies.append_column("doc_id", pa.array(np.full(len(copies), _LAST_ID)))
    yield from pa.concat_tables([originals, copies.select(originals.column_names)]).combine_chunks().to_batches()


def _count_originals(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters that new rows of some texts bring; state holds the original of each text."""
    new = pd.concat(list(frames))
    copies, new = new[new["copies"] > 0], new[new["copies"] == 0]
    held = pd.DataFrame(dict(zip(_ROW, state.get, strict=True))) if state.exists else new[:0]
    held["digest"] = held["digest"].map(bytes)
    rows = pd.concat([held[_ROW].assign(held=True), new[_ROW].assign(held=False)]).sort_values(_ROW)
    original = ~rows["digest"].duplicated()
    state.update(tuple(rows.loc[original.values, c].tolist() for c in _ROW))
    changes = pd.concat([
        rows[original & ~rows["held"]].assign(n=1), rows[~original & rows["held"]].assign(n=-1),
        *(r.assign(failed=r["failed"] | _COPY) for r in (rows[~original].assign(n=1), copies.assign(n=copies["copies"])))])
    yield changes.groupby(_COUNTED, as_index=False)["n"].sum()


def _states(spark: SparkSession, path: str, texts: int) -> int:
    """The number of state entries, which the first run fixes for all later ones."""
    if path_kind(spark, path) is None:
        spark.range(1).select(F.lit(max(1, texts // TEXTS_PER_STATE)).alias("states")).write.parquet(path)
    return spark.read.parquet(path).first()["states"]


def count_failures(docs: DataFrame, labels: DataFrame, out: str, texts: int = 1 << 24) -> DataFrame:
    """Documents by part and set of failed filters: ``part, failed, good, toxic, n``.

    ``docs`` is a stream with doc_id (a whole number), text and source; null
    text is empty, and a null source is the part "". ``labels`` (doc_id,
    quality, toxic) says which documents are good or toxic; those without a label
    are neither. ``failed`` has one bit for each filter of ``FILTERS``, the lowest
    for A. Of the rows with one text, the original has the smallest doc_id, null
    being the largest; of several with that id, it is the first by source and
    label. All others are copies. Everything available is processed; progress and
    counters stay in ``out``, where a later run goes on. ``texts`` says roughly
    how many documents are to be expected in all.
    """
    spark = docs.sparkSession
    judged = map_batches(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"), "text",
                                     F.coalesce("source", F.lit("")).alias("part")), _judge,
                         "doc_id long, part string, failed int, digest binary")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = judged.join(marks, "doc_id", "left").select(
        "digest", "doc_id", "part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    kind = "part string, failed int, good boolean, toxic boolean"
    combined = map_batches(rows, _combine, f"digest binary, doc_id long, {kind}, copies long")
    held = ("digest array<binary>, doc_id array<long>, part array<string>, failed array<int>, good array<boolean>, "
            "toxic array<boolean>")
    entry = F.pmod(F.xxhash64("digest"), F.lit(_states(spark, f"{out}/states", texts)))
    changes = combined.withColumn("entry", entry).groupBy("entry").applyInPandasWithState(
        _count_originals, f"{kind}, n long", held, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, number: int) -> None:
        batch.groupBy(*_COUNTED).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{out}/changes/batch={number}")

    query = (changes.writeStream.outputMode("update").option("checkpointLocation", f"{out}/progress")
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    if path_kind(spark, f"{out}/changes") is None:  # no document has come yet
        return spark.createDataFrame([], f"{kind}, n long")
    return (spark.read.schema(f"{kind}, n long").option("recursiveFileLookup", True).parquet(f"{out}/changes")
            .groupBy(*_COUNTED).agg(F.sum("n").alias("n")).filter("n != 0"))


def order_report(counters: DataFrame) -> DataFrame:
    """What each filter does in each order, for every part: a row for each of 120 orders and five steps.

    ``kept`` after the step, ``removed`` in it, ``redundant`` (failing the
    filter, but gone before), ``unique_fails`` (failing no other), ``good_lost``
    and ``toxic_lost`` (of those removed), and ``shapley``, what the filter
    removes in all orders together. No counters give no rows.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    own = np.array([[1 << FILTERS.index(f) for f in order] for order in orders])
    before = np.cumsum(own, axis=1) - own
    sets = np.arange(1 << len(FILTERS))
    fails, gone = ((sets & x[:, :, None]) != 0 for x in (own, before))
    report = [("kept", ~fails & ~gone), ("removed", fails & ~gone), ("redundant", fails & gone),
              ("unique_fails", own[:, :, None] == sets)]

    def work(rows: pa.Table) -> pa.Table:
        n = rows.column("n").to_numpy()
        failed = rows.column("failed").to_numpy()

        def total(chosen: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(sets), np.int64)
            np.add.at(sums, failed[chosen], n[chosen])
            return sums

        every = total(np.ones(len(n), bool))
        columns = {name: (flags @ every).ravel() for name, flags in report}
        for name in ("good", "toxic"):
            columns[f"{name}_lost"] = (report[1][1] @ total(rows.column(name).to_numpy().astype(bool))).ravel()
        by_filter = np.bincount(own.ravel(), columns["removed"], minlength=len(sets) + 1).astype(np.int64)
        columns["shapley"] = by_filter[own.ravel()]
        size = own.size
        return pa.table({"part": pa.array([rows.column("part")[0].as_py()] * size, pa.string()),
                         "filter_order": np.repeat(orders, len(FILTERS)).tolist(),
                         "step": pa.array(np.tile(np.arange(1, 6), len(orders)), pa.int32()),
                         **{name: pa.array(c, pa.int64()) for name, c in columns.items()}})

    names = [*(name for name, _ in report), "good_lost", "toxic_lost", "shapley"]
    return counters.groupBy("part").applyInArrow(
        work, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names))


def audited_filters(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit the filters over the ``documents`` table, read as a stream of its files."""
    docs = read_table(spark, folder, "documents")
    files = -(-len(docs.inputFiles()) // BATCHES)
    stream = read_records(spark, f"{folder}/documents.parquet", schema=docs.schema, max_files_per_trigger=max(1, files))
    return order_report(count_failures(stream, read_table(spark, folder, "labels"),
                                       out or new_output_dir(spark, "filter-audit"), docs.count()))
