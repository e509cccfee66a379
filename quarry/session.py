"""Session helpers: a tuned local session and the shared work folder.

Jobs that cut lineage (iterative PageRank, global numbering) or publish
results write under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage; only a local-mode session
without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "quarry", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings these jobs assume.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    Arrow for pandas exchange, RocksDB state for streaming aggregations and
    no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh private folder; a cluster
    session without one is an error, because executors need shared storage.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running these jobs")
    path = tempfile.mkdtemp(prefix="quarry-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under the work folder for one run of a job."""
    base = work_dir(spark)
    return f"{base}/out/{name}/{uuid.uuid4().hex}"


def _located(spark: SparkSession, path: str):
    """Spark's own file system for ``path``, and the path as it knows it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    store, where = _located(spark, path)
    return sorted(f.getPath().getName() for f in store.listStatus(where)) if store.exists(where) else []


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"file"``, ``"folder"`` or ``None``, as Spark's own file system sees ``path``."""
    store, where = _located(spark, path)
    if not store.exists(where):
        return None
    return "file" if store.getFileStatus(where).isFile() else "folder"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for one that the same run has made."""
    store, where = _located(spark, path)
    store.delete(where, True)


class RunFolder:
    """A fresh folder for the intermediate tables of one run, which can delete what it stored."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path = spark, new_output_dir(spark, name)

    def delete(self, label: str) -> None:
        """Delete the table ``label`` of this folder."""
        remove_folder(self.spark, f"{self.path}/{label}")
