"""Order-dependent operators: global numbering, running offsets, runs, sorts and top-k.

No operator here uses a window over all rows in one partition. Two building
blocks carry the rest:

* ``with_offsets`` - a running sum in the order of a unique whole-number key.
  Rows are cut into buckets by key range, so none holds more rows than its
  range is wide; a window per bucket gives the in-bucket running sum, and a
  table with one row per bucket gives each bucket's starting offset.
* ``with_position`` - dense 1-based positions in the order of any sort key.
  A range-partitioned sort numbers rows within each partition; the result is
  checkpointed so those numbers are fixed, and a table of per-partition counts
  (one row per partition) turns them into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import padded_count_line
from quarry.session import work_dir

ROWS_PER_BUCKET = 1 << 20
_ID_BITS = 33


def _order_cols(order_by) -> list[Column]:
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def add_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                bucket: str = "_bucket") -> DataFrame:
    """Tag rows with ranges of a unique whole-number key, each ``rows_per_bucket`` wide.

    As no key repeats, a bucket holds at most that many rows (twice as many
    around zero), whatever gaps and outliers the key has, and no pass over the
    data is needed. The key should come in dense stretches, as line numbers,
    offsets and Spark's increasing ids do: lone values make a bucket each.
    """
    return df.withColumn(bucket, F.expr(f"`{order_col}` div {rows_per_bucket}"))


def with_offsets(df: DataFrame, order_col: str, size, out: str = "offset",
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out``: the sum of ``size`` over all rows strictly before each row.

    ``order_col`` must be a whole number and unique. With ``size=1`` the result
    is a 0-based dense row number.
    """
    size_col = F.lit(size) if isinstance(size, int) else (F.col(size) if isinstance(size, str) else size)
    b = add_buckets(df.withColumn("_size", size_col.cast("long")), order_col, rows_per_bucket)
    w = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local", F.coalesce(F.sum("_size").over(w), F.lit(0)))
    starts = _bucket_starts(b.groupBy("_bucket").agg(F.sum("_size").alias("_total")), "_total")
    return (local.join(starts, "_bucket")
            .withColumn(out, F.col("_start") + F.col("_local"))
            .drop("_bucket", "_size", "_local", "_start"))


def _bucket_starts(totals: DataFrame, total_col: str) -> DataFrame:
    """Exclusive running total over a table with one row per bucket."""
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_bucket", F.coalesce(F.sum(total_col).over(w), F.lit(0)).alias("_start"))


def with_position(df: DataFrame, order_by, out: str = "position", within=None) -> DataFrame:
    """Add ``out``: the dense 1-based position of each row in the order ``order_by``.

    Rows equal in the whole key are numbered in some order; pass a unique
    tie-breaker for a deterministic result. With ``within`` (leading columns
    of ``order_by``) the numbering restarts for each value of those columns.
    The sorted rows are checkpointed to the shared work folder, so the
    numbering survives lost executors and is read, not recomputed, later.
    """
    work_dir(df.sparkSession)
    keys = _order_cols(order_by)
    frozen = df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright("_mid", _ID_BITS)
    counts = frozen.groupBy(pid.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    starts = _bucket_starts(counts, "_n")
    res = (frozen.withColumn("_bucket", pid)
           .join(F.broadcast(starts), "_bucket")
           .withColumn(out, F.col("_start") + F.col("_mid").bitwiseAND((1 << _ID_BITS) - 1) + 1)
           .drop("_bucket", "_start", "_mid"))
    if within:
        within = [within] if isinstance(within, str) else list(within)
        firsts = res.groupBy(*within).agg(F.min(out).alias("_first"))
        res = (res.join(firsts, within).withColumn(out, F.col(out) - F.col("_first") + 1).drop("_first"))
    return res


def top_k(df: DataFrame, k: int, order_by, out: str = "rank") -> DataFrame:
    """The first ``k`` rows in the order ``order_by`` with their 1-based rank.

    Planned as a per-partition top-k and a final merge of at most ``k`` rows
    per partition (``TakeOrderedAndProject``); only ``k`` rows meet in one task.
    """
    keys = _order_cols(order_by)
    top = df.orderBy(*keys).limit(k)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*keys)))


def top_k_per_group(df: DataFrame, k: int, group, order_by, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group. The rank filter is pushed below the shuffle
    (``WindowGroupLimit``), so a large group is cut to ``k`` rows per partition first."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*_order_cols(order_by))
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k)


def head(df: DataFrame, k: int | None, order_by) -> DataFrame:
    """The first ``k`` rows in order; an absent or non-positive ``k`` keeps every row."""
    keys = _order_cols(order_by)
    if k is None or k <= 0:
        return df.orderBy(*keys)
    return df.orderBy(*keys).limit(k)


def sort_lines(df: DataFrame, col: str = "line", reverse: bool = False, k: int | None = None,
               tie: str | None = None, out: str = "position") -> DataFrame:
    """Sort strings globally, duplicates kept, ascending or descending by code point.

    With ``k`` only the first ``k`` rows are kept (a preview, planned as top-k).
    Without it every row gets a dense position.
    """
    key = F.col(col).desc() if reverse else F.col(col).asc()
    keys = [key] + ([F.col(tie)] if tie else [])
    if k is not None and k > 0:
        return top_k(df, k, keys, out=out).withColumn(out, F.col(out).cast("int"))
    return with_position(df, keys, out=out)


def sort_counts(counts: DataFrame, key: str, count: str = "count", ascending: bool = False,
                out: str = "position") -> DataFrame:
    """Number a count table by count (descending by default), ties by ascending key."""
    c = F.col(count).asc() if ascending else F.col(count).desc()
    return with_position(counts, [c, F.col(key).asc()], out=out)


def sortable_counts(counts: DataFrame, key: str, count: str = "count", out: str = "line") -> DataFrame:
    """Render ``%010d<TAB>key`` lines, so text order equals count order."""
    return counts.select(padded_count_line(count, key).alias(out))


def count_runs(df: DataFrame, value: str, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET,
               out_start: str = "start", out_count: str = "count") -> DataFrame:
    """Collapse consecutive equal values (in ``order_col`` order) to one row per run.

    Returns ``out_start`` (the run's first ``order_col``), ``value`` and
    ``out_count``. Runs are found without grouping by value, so one value
    holding a large share of the rows is not a hot key: every row compares
    with its predecessor (within its bucket, or the last row of the previous
    bucket). Only the rows that start a run go on; a run is as long as the way
    to the next start, in its bucket or a later one.
    """
    b = add_buckets(df.select(order_col, value), order_col, rows_per_bucket)
    buckets = Window.orderBy("_bucket")
    # What each bucket has to know of the others: the last value before it, and how many rows.
    ends = b.groupBy("_bucket").agg(F.max_by(value, order_col).alias("_last"), F.count(F.lit(1)).alias("_n"))
    before = ends.select(
        "_bucket", F.lag("_last").over(buckets).alias("_carry"), F.lag("_bucket").over(buckets).isNull().alias("_opens"),
        (F.sum("_n").over(buckets) - F.col("_n")).alias("_rows_before"),
        F.sum("_n").over(buckets.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_rows"))
    w = Window.partitionBy("_bucket").orderBy(order_col)
    numbered = b.withColumns({"_row": F.row_number().over(w), "_previous": F.lag(value).over(w)}).join(before, "_bucket")
    first = F.col("_row") == 1
    previous = F.when(first, F.col("_carry")).otherwise(F.col("_previous"))
    starts = (numbered.filter((first & F.col("_opens")) | ~previous.eqNullSafe(F.col(value)))
              .select("_bucket", order_col, value, "_rows", (F.col("_rows_before") + F.col("_row")).alias("_at")))
    later = starts.groupBy("_bucket").agg(F.min("_at").alias("_first")).select(
        "_bucket", F.lead("_first").over(buckets).alias("_later"))
    end = F.coalesce(F.lead("_at").over(w), F.col("_later"), F.col("_rows") + 1)
    return starts.join(later, "_bucket").select(
        F.col(order_col).alias(out_start), value, (end - F.col("_at")).alias(out_count))
