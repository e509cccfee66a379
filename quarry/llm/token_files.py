"""Token counts of documents in flat token files, which have no index.

A flat file is nothing but token ids of fixed width, with a separator id after
each document. Files are cut into blocks that tasks read on their own. A task
finds all separators of its block at once; a running maximum over the blocks of
a file then tells each block where its first document began.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import map_batches, stored

BLOCK_TOKENS = 1 << 20


def open_store(path: str):
    """The file system of a path or URI, and the path in it."""
    from pyarrow import fs

    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _scan(end_id: int, kind: str, block_tokens: int):
    width = np.dtype(kind).itemsize

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            store, path = open_store(row["path"])
            first = row["block"] * block_tokens
            with store.open_input_file(path) as file:
                ids = np.frombuffer(file.read_at(block_tokens * width, first * width), kind)
            ends = np.flatnonzero(ids == end_id) + first + 1
            total = row["length"] // width
            if first + len(ids) == total and ids[-1] != end_id:
                ends = np.append(ends, total + 1)  # as if the missing separator stood there
            yield pa.RecordBatch.from_pydict(
                {"path": [row["path"]], "block": [row["block"]], "ends": pa.array([ends], pa.list_(pa.int64()))})

    return work


def count_tokens(spark: SparkSession, folder: str, end_id: int, kind: str = "<u4",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each document of all flat files in ``folder``: file, doc_no, start and n_tokens.

    ``doc_no`` counts from 0 in each file, ``start`` is the position of the
    first token in the file, and ``n_tokens`` leaves the separator out. Tokens
    after the last separator are a document too. Empty files have none. Ids are
    of the numpy type ``kind``; a file whose size is no multiple of it is an error.
    """
    width = np.dtype(kind).itemsize
    files = (spark.read.format("binaryFile").load(folder).filter(F.col("length") > 0)
             .select("path", F.when(F.col("length") % width == 0, F.col("length"))
                     .otherwise(F.raise_error(F.concat(F.lit("cut-off token file "), "path")).cast("long")).alias("length")))
    last = F.expr(f"(length div {width} - 1) div {block_tokens}")
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last))).repartition("path", "block")
    found = stored(map_batches(blocks, _scan(end_id, kind, block_tokens), "path string, block long, ends array<long>"),
                   "separators")
    # Each block's documents go on from the last separator in any block before it.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "path", "block", F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("from"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("docs_before"))
    starts = F.concat(F.array("from"), "ends")
    return (found.join(carried, ["path", "block"])
            .select("path", "docs_before", starts.alias("starts"), F.posexplode("ends").alias("i", "end"))
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("docs_before") + F.col("i")).alias("doc_no"),
                    F.get("starts", F.col("i")).alias("start"),
                    (F.col("end") - F.get("starts", F.col("i")) - 1).alias("n_tokens")))
