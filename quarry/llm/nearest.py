"""Exact top-k inner-product search as a nearest-neighbour join over Voronoi cells.

A fixed number of pivots cuts the space into cells, and queries are grouped by the
same cells. Each query is first answered from its own cell. A vector's product with a
query is at most the pivot's product plus the query's length times the vector's distance
from the pivot; so from the scores found and each cell's pivot follows how far from it a
vector must lie to matter to a group. Only such vectors are copied to the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import map_batches, read_table, stored

PIVOTS = 16
#: Vectors and queries that meet in one task at a time.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
#: Allowance for rounding in distances, relative to the largest component of a pivot.
SLACK = 1e-6


def integer_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null or empty, or hold a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _cells(pivots: np.ndarray):
    """Add the nearest pivot of each vector, and how far it is."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = _matrix(batch.column("vector"))
        square = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
        cell = square.argmin(1)
        far = np.sqrt(np.maximum(0.0, square[np.arange(len(cell)), cell]))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(cell.astype(np.int32)),
                                          pa.array(far)], ["vec_id", "vector", "cell", "far"])

    return work


def _needs(pivots: np.ndarray):
    """For each query group and cell, the least distance from the pivot at which a vector can reach a query's limit."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = _matrix(batch.column("vector"))
        length = np.maximum(np.sqrt((queries ** 2).sum(1)), 1e-300)[:, None]
        limit = batch.column("limit").to_numpy(zero_copy_only=False).astype(float)[:, None]  # null: no limit
        least = np.where(np.isnan(limit), -np.inf, (limit - queries @ pivots.T) / length)
        groups, at = np.unique(batch.column("cell").to_numpy(), return_inverse=True)
        lowest = np.full((len(groups), len(pivots)), np.inf)
        np.minimum.at(lowest, at, least)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(groups, len(pivots))), pa.array(np.tile(np.arange(len(pivots), dtype=np.int32), len(groups))),
             pa.array(lowest.ravel())], ["grp", "cell", "least"])

    return work


def _solve(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        order = np.argsort(right.column("vec_id").to_numpy(), kind="stable")
        ids = right.column("vec_id").to_numpy()[order]
        queries = left.column("vec_id").to_numpy()
        scores = _matrix(left.column("vector").combine_chunks()) @ _matrix(right.column("vector").combine_chunks())[order].T
        scores[queries[:, None] == ids] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # ties keep ascending ids
        kept = np.take_along_axis(scores, best, 1)
        ok = np.isfinite(kept)
        return pa.table([np.repeat(queries, best.shape[1])[ok.ravel()], ids[best][ok], kept[ok].astype(np.int64)], names)

    return run


def _met(asked: DataFrame, sent: DataFrame, k: int, blocks: int, parts: int) -> DataFrame:
    """The ``k`` best of the vectors ``sent`` to a group for each of its queries, from each block of vectors."""
    block, part = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (blocks, parts))
    every_block, every_part = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, parts))
    keys = ["grp", "block", "part"]
    left = asked.select("vec_id", "vector", F.col("cell").alias("grp"), every_block.alias("block"), part.alias("part"))
    right = sent.select("vec_id", "vector", "grp", block.alias("block"), every_part.alias("part"))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _solve(k), "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_matches(queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS,
                block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, the query's own vec_id left out.

    Both tables have vec_id and an integer ``vector`` of one common length;
    ties go to the smaller vec_id. Returns query_id, rank, vec_id and score;
    with fewer than ``k`` other vectors, all of them. A repeated query counts
    once; repeated vectors each count.
    """
    spark = vectors.sparkSession
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.array([r["vector"] for r in chosen], np.float64)
    schema = "vec_id long, vector array<long>, cell int, far double"
    data = stored(map_batches(vectors.select("vec_id", "vector"), _cells(pivots), schema), "cells")
    asked = stored(map_batches(queries.select("vec_id", "vector").dropDuplicates(["vec_id"]), _cells(pivots), schema),
                   "query-cells")
    blocks, parts = (max(1, -(-t.count() // size)) for t, size in ((data, block_rows), (asked, block_queries)))
    near = stored(_best(_met(asked, data.withColumn("grp", F.col("cell")), k, blocks, parts), k), "own-cell-matches")

    limits = near.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("limit"))
    least = (map_batches(asked.join(limits, "vec_id", "left").select("vector", "cell", "limit"), _needs(pivots),
                         "grp int, cell int, least double")
             .groupBy("grp", "cell").agg((F.min("least") - SLACK * float(np.abs(pivots).max())).alias("least")))
    # One row for each group and cell, PIVOTS squared at most.
    sent = (data.join(F.broadcast(least.filter("grp != cell")), "cell").filter(F.col("far") >= F.col("least")))
    found = near.drop("rank").union(_met(asked, sent, k, blocks, parts))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all ``embeddings``, of every vector whose vec_id is divisible by 50."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_matches(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)
