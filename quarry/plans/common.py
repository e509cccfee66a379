"""Helpers shared by the jobs in ``quarry.plans``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_output_dir
from quarry.sources.files import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    """The caller's output folder, or a fresh one under the shared work folder."""
    return out.rstrip("/") if out else new_output_dir(spark, job)
