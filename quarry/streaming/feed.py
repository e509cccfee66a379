"""Structured Streaming over a keyed, timestamped record log.

Records have the columns of a Kafka topic read as text: ``topic, partition,
offset, timestamp, key, value``. ``read_records`` reads them from Kafka, or
from Parquet files with the same columns (used for replay and tests).

Progress lives in the checkpoint folder, so a stopped query resumes where it
left off. Append jobs use the file sink, whose commit log makes each
micro-batch land exactly once. Running aggregates use ``update`` mode and a
``ResultTable``: every micro-batch writes its changed rows into its own
``batch_id=N`` folder (rewritten whole if the batch is replayed), and now and then
all of them are merged into a snapshot, so that readers have few changes to apply.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import EARTHQUAKE_KEYWORDS, contains_any, java_trim, words
from quarry.session import folder_names, path_kind, remove_folder

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def read_records(spark: SparkSession, source: str, fmt: str = "parquet", starting: str = "earliest",
                 options: dict | None = None, max_files_per_trigger: int | None = None,
                 schema: T.StructType = RECORD_SCHEMA, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a record log as a streaming DataFrame.

    ``fmt='kafka'``: ``source`` is the topic; pass ``kafka.bootstrap.servers``
    in ``options`` (needs the Kafka connector on the classpath);
    ``max_offsets_per_trigger`` splits a large backlog into bounded
    micro-batches. Otherwise
    ``source`` is a Parquet file or folder of record files; a single file is
    read through its folder with a file-name filter.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", source)
                  .option("startingOffsets", starting).options(**options))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        raw = reader.load()
        return raw.select("topic", "partition", "offset", "timestamp",
                          F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source
    if path_kind(spark, source) == "file":
        path, name = os.path.split(source.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
    return reader.format(fmt).load(path)


def run_append(stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
               partition_by=None, once: bool = True) -> DataFrame:
    """Append a stream to a file table with exactly-once commits; return the table.

    With ``once`` the query processes everything available and stops (a
    restart later continues from the checkpoint). Without it, new records are
    taken as they come, and the call returns when the query is stopped.
    """
    w = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if once:
        w = w.trigger(availableNow=True)
    q = w.start(sink)
    q.awaitTermination()
    _raise_if_failed(q)
    return stream.sparkSession.read.format(fmt).load(sink)


def write_records(records: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet", topic: str | None = None,
                  options: dict | None = None, once: bool = True):
    """Append keyed records to a topic (``fmt='kafka'``, ``sink`` = bootstrap servers) or a file sink.

    Batch DataFrames are written directly; streaming ones through a query
    with its progress in ``checkpoint``. Returns the started query (streams)
    or ``None`` (batches).
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("kafka.bootstrap.servers", sink)
        if topic:
            options.setdefault("topic", topic)
        records = records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    if not records.isStreaming:
        w = records.write.format(fmt).options(**options).mode("append")
        if fmt == "kafka":
            w.save()
        else:
            w.save(sink)
        return None
    w = records.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint).options(**options)
    if once:
        w = w.trigger(availableNow=True)
    q = w.start() if fmt in ("kafka", "console") else w.start(sink)
    if once:
        q.awaitTermination()
        _raise_if_failed(q)
    return q


def _raise_if_failed(q) -> None:
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


#: Changes are merged into a new snapshot once they have this many rows, and as many as the last one.
SNAPSHOT_ROWS = 1_000_000


class ResultTable:
    """A table of the latest row per key that a stream keeps up to date.

    It is a snapshot and the changes of later micro-batches. As a snapshot is
    due when the changes have grown to its size, a reader never goes through more
    than about twice the table, however long the stream has run, and writing
    snapshots costs no more than the changes did. A snapshot counts once it is
    complete; until then readers use the one before.
    """

    def __init__(self, spark: SparkSession, path: str, keys, schema: T.StructType, snapshot_rows: int = SNAPSHOT_ROWS):
        self.spark, self.path, self.schema, self.snapshot_rows = spark, path, schema, snapshot_rows
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self.written: list[int] = []  # micro-batches of this run whose changes are still there
        self.waiting: int | None = None  # rows of changes since the last snapshot

    def _complete(self, folder: str) -> bool:
        return path_kind(self.spark, f"{folder}/_SUCCESS") is not None

    def snapshot(self) -> tuple[int, str | None]:
        """The last micro-batch that the newest complete snapshot covers, and its folder."""
        root = f"{self.path}/_snapshots"
        for name in reversed(folder_names(self.spark, root)):
            if self._complete(f"{root}/{name}"):
                return int(name.split("-")[0]), f"{root}/{name}"
        return -1, None

    def changes(self) -> list[str]:
        """Folders of the changes that the snapshot does not cover."""
        covered, _ = self.snapshot()
        names = [n for n in folder_names(self.spark, self.path) if n.startswith("batch_id=")]
        return [f"{self.path}/{n}" for n in names if int(n[9:]) > covered and self._complete(f"{self.path}/{n}")]

    def rows(self) -> DataFrame:
        """The current rows."""
        numbered = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        found = self.spark.createDataFrame([], numbered)
        _, folder = self.snapshot()
        if folder:
            found = self.spark.read.schema(self.schema).parquet(folder).withColumn("batch_id", F.lit(-1).cast("long"))
        if changes := self.changes():
            found = found.union(self.spark.read.schema(numbered).option("basePath", self.path).parquet(*changes))
        others = [c for c in self.schema.names if c not in self.keys]
        last = F.max("batch_id").over(Window.partitionBy(*self.keys))
        return found.withColumn("_last", last).filter(F.col("batch_id") == F.col("_last")).select(*self.keys, *others)

    def write(self, batch: DataFrame, number: int) -> None:
        """Store the changed rows of a micro-batch; a ``foreachBatch`` writer."""
        folder = f"{self.path}/batch_id={number}"
        batch.write.mode("overwrite").parquet(folder)
        if self.waiting is None:
            changes = self.changes()
            self.waiting = self.spark.read.parquet(*changes).count() if changes else 0
        else:
            self.waiting += self.spark.read.schema(self.schema).parquet(folder).count()
        self.written.append(number)
        covered, last = self.snapshot()
        if self.waiting < self.snapshot_rows or (last and self.waiting < self.spark.read.parquet(last).count()):
            return
        self.rows().write.parquet(f"{self.path}/_snapshots/{number:012d}-{uuid.uuid4().hex[:8]}")
        self.waiting = 0
        # Readers that opened the table before this snapshot may still need the changes that it covers.
        for old in [n for n in self.written if n <= covered]:
            remove_folder(self.spark, f"{self.path}/batch_id={old}")
            self.written.remove(old)


def run_upsert(aggregated: DataFrame, keys, table: str, checkpoint: str, once: bool = True,
               snapshot_rows: int = SNAPSHOT_ROWS) -> DataFrame:
    """Run a streaming aggregate in update mode into a :class:`ResultTable`; return the current rows.

    Without ``once`` new records are taken as they come, and the call returns
    when the query is stopped.
    """
    result = ResultTable(aggregated.sparkSession, table, keys, aggregated.schema, snapshot_rows)
    _run_batches(aggregated, result.write, checkpoint, once, "update")
    return result.rows()


def _run_batches(stream: DataFrame, write, checkpoint: str, once: bool, mode: str) -> None:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    _raise_if_failed(query)


def run_enriched(stream: DataFrame, enrich, schema: T.StructType | str, sink: str, checkpoint: str,
                 once: bool = True) -> DataFrame:
    """Append what ``enrich`` makes of every micro-batch to a table; return the table.

    ``enrich`` is called for each micro-batch, so it can look up tables that
    change while the stream runs. Each micro-batch has a folder of its own, which
    is written anew if the batch is repeated: its rows appear exactly once.
    """
    def write(batch: DataFrame, number: int) -> None:
        enrich(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={number}")

    _run_batches(stream, write, checkpoint, once, "append")
    spark = stream.sparkSession
    if path_kind(spark, sink) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(sink)


# ---------------------------------------------------------------------------
# Stream transformations; each works on batch DataFrames too.
# ---------------------------------------------------------------------------

def keyword_alerts(records: DataFrame, keywords=EARTHQUAKE_KEYWORDS) -> DataFrame:
    """Records whose lower-cased value contains any keyword, each once."""
    return records.filter(contains_any("value", keywords)).select("partition", "offset", "timestamp", "key", "value")


def author(author_field: int = 1) -> Column:
    """The user id in a tab field of the value; null if it is missing, empty or ``NULL``."""
    field = java_trim(F.get(F.split("value", "\t", -1), F.lit(author_field)))
    return F.when(~field.isin("", "NULL"), field)


def with_author(records: DataFrame, profiles: DataFrame, author_field: int = 1) -> DataFrame:
    """Add ``user_id`` (tab field ``author_field`` of the value) and that user's name, location and followers.

    ``profiles`` has one row per ``user_id``. Records without an author or a
    profile stay, with nulls.
    """
    authored = records.withColumn("user_id", author(author_field))
    return authored.join(profiles.select("user_id", "name", "location", "followers"), "user_id", "left")


def burst_cells(records: DataFrame, gap_minutes: int = 10, keywords=EARTHQUAKE_KEYWORDS) -> DataFrame:
    """Keyword matches by author and time cell: ``cell, author, first, last, records``.

    Cells are as wide as the gap that parts two bursts, so all matches of a cell
    belong to one burst, however late they come. The state of a stream is a row
    for each cell and author.
    """
    cell = F.expr(f"unix_micros(timestamp) div {gap_minutes * 60_000_000}")
    hits = records.filter(contains_any("value", keywords) & F.col("timestamp").isNotNull())
    return hits.groupBy(cell.alias("cell"), author().alias("author")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("records"))


def bursts(cells: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Bursts of matches that follow each other within the gap: ``burst_start, burst_end, records, authors``.

    ``cells`` comes from :func:`burst_cells`. Only one row for each cell with a
    match meets in one task: at most 53,000 a year for ten minutes.
    """
    spans = cells.groupBy("cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.orderBy("cell")
    before = F.lag("last").over(in_time)
    opens = before.isNull() | (F.unix_micros("first") - F.unix_micros(before) >= gap_minutes * 60_000_000)
    spans = spans.withColumn("opens", F.when(opens, F.col("first"))).select(
        "cell", F.last("opens", ignorenulls=True).over(in_time).alias("burst_start"))
    return cells.join(spans, "cell").groupBy("burst_start").agg(
        F.max("last").alias("burst_end"), F.sum("records").alias("records"), F.count_distinct("author").alias("authors"))


def with_event_date(records: DataFrame, out: str = "event_date") -> DataFrame:
    """Add the UTC calendar date of each record's timestamp, whatever the session time zone."""
    return records.withColumn(out, F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")))


def copies(records: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Records grouped by (key, value, timestamp), null key equal to null, with their number.

    Exact by default, which keeps one state entry per distinct record. With
    ``max_delay`` (for example ``"2 days"``) the stream may forget records
    older than that behind the newest event time, bounding the state; a copy
    arriving later than that is then dropped.
    """
    if max_delay and records.isStreaming:
        records = records.withWatermark("timestamp", max_delay)
    return records.groupBy("key", "value", "timestamp").agg(F.count(F.lit(1)).alias("copies"))


def keyword_window_counts(records: DataFrame, minutes: int = 10, lateness: str | None = None,
                          keywords=EARTHQUAKE_KEYWORDS) -> DataFrame:
    """Keyword matches per ``minutes``-long event-time window aligned to midnight UTC.

    Every match counts, however late it arrives; the state is one row per
    window. ``lateness`` (for example ``"7 days"``) lets the stream forget
    windows that far behind the newest record, and later matches with them.
    """
    hits = records.filter(contains_any("value", keywords))
    if lateness:
        hits = hits.withWatermark("timestamp", lateness)
    return (hits.groupBy(F.window("timestamp", f"{minutes} minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("matches"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "matches"))


def record_word_counts(records: DataFrame, text_field: int = 3) -> DataFrame:
    """Running word counts of tab field ``text_field`` of each value; short records add nothing."""
    parts = F.split(F.col("value"), "\t", -1)
    text = F.when(F.size(parts) > text_field, F.get(parts, text_field))
    return (records.select(F.explode(words(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
