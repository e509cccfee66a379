"""Reading tables, storing intermediate results and running Arrow functions in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_output_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function to every Arrow batch of ``df`` in place; rows neither move nor meet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from work(batch)

    return df.mapInArrow(run, schema)


def free_prefix(df: DataFrame, prefix: str) -> str:
    """``prefix``, with as many underscores behind it as it takes to begin no column of ``df``."""
    while any(c.lower().startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix
