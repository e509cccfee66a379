"""Readers and writers for tables, line files and headerless delimited text.

Text outputs are written the way line-oriented tools expect them: no header,
no quoting, no escaping, missing values written ``null``. Values must then
hold no separator or newline, which holds for every job here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import folder_names, path_kind


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str, with_pos: bool = False) -> DataFrame:
    """Scan plain or gzipped UTF-8 text, one row per line (codec chosen by file extension).

    With ``with_pos`` the rows carry ``file`` and ``pos``; ordering by
    ``(file, pos)`` gives file order. ``pos`` is increasing, not dense: a file
    split by block keeps its blocks in offset order within one scan.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if not with_pos:
        return df
    return df.select(F.col("_metadata.file_path").alias("file"),
                     F.monotonically_increasing_id().alias("pos"), "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a line file (or folder of them) as ``line_no, line`` in file order.

    Files are taken in path order and lines in their order within each file;
    ``line_no`` is dense and 0-based. Numbering needs one global sort, done
    with the checkpointed positions of ``ordering.with_position``.
    """
    from quarry.operators.ordering import with_position

    lines = read_lines(spark, path, with_pos=True)
    numbered = with_position(lines, [F.col("file"), F.col("pos")], out="line_no")
    return numbered.select((F.col("line_no") - 1).alias("line_no"), "line")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   null_value: str | None = None) -> DataFrame:
    """Read headerless delimited text by position with a declared schema and no quoting.

    Text columns hold the field exactly as it stands, also if it is empty or
    says ``null``, unless ``null_value`` names a text that stands for null;
    fields of other types are null if they cannot be read.
    Extra trailing fields are ignored; missing trailing fields are null.
    """
    fields = F.split("value", "\\Q" + sep + "\\E", -1)
    values = [F.get(fields, F.lit(i)) for i in range(len(schema))]
    if null_value is not None:
        values = [F.nullif(v, F.lit(null_value)) for v in values]
    columns = [v.try_cast(f.dataType).alias(f.name) for v, f in zip(values, schema.fields, strict=True)]
    return spark.read.text(path).select(*columns)


def read_edges(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read a tab-separated edge list: the first two fields are ``src`` and ``dst``.

    With ``strict`` a line with fewer than two fields fails the job.
    """
    fields = F.split(F.col("value"), "\t", -1)
    src, dst = F.get(fields, 0), F.get(fields, 1)
    df = spark.read.text(path)
    if strict:
        dst = F.when(F.size(fields) >= 2, dst).otherwise(
            F.raise_error(F.concat(F.lit("edge line with fewer than two fields: "), F.col("value"))))
        return df.select(src.alias("src"), dst.alias("dst"))
    return df.filter(F.size(fields) >= 2).select(src.alias("src"), dst.alias("dst"))


def _text_writer(df: DataFrame, path: str, gzip: bool, mode: str):
    w = df.write.mode(mode)
    if gzip:
        w = w.option("compression", "gzip")
    return w


def write_lines(df: DataFrame, path: str, col: str | Column | None = None, gzip: bool = False,
                mode: str = "overwrite") -> None:
    """Write one string per line, optionally gzipped."""
    if col is not None:
        df = df.select((F.col(col) if isinstance(col, str) else col).alias("value"))
    _text_writer(df, path, gzip, mode).text(path)


def delimited_line(df: DataFrame, sep: str = "\t", null_value: str = "null") -> Column:
    """Render every column as text and join them with ``sep``; nulls become ``null_value``."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        parts.append(F.coalesce(c.cast("string"), F.lit(null_value)))
    return F.concat_ws(sep, *parts)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", gzip: bool = False,
                    null_value: str = "null", mode: str = "overwrite") -> None:
    """Write TSV with no header, quoting or trimming. Row order within each part file is kept."""
    write_lines(df.select(delimited_line(df, sep, null_value).alias("value")), path, gzip=gzip, mode=mode)


def write_split(df: DataFrame, by: str, path: str, order_by: list, sep: str = "\t",
                null_value: str = "null") -> None:
    """Write one sorted TSV output per value of ``by`` (for example one per gender).

    A single range-partitioned sort orders every category; the partitioned
    writer then routes rows to ``by=<value>`` folders.
    """
    body = df.drop(by)
    line = delimited_line(body, sep, null_value)
    (df.orderBy(by, *order_by)
     .select(F.col(by), line.alias("value"))
     .write.mode("overwrite").partitionBy(by).text(path))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a result once as a Parquet table and return the table for reading.

    Every later use (text exports, the caller's collect) reads the stored
    rows instead of recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written versions of a table."""
    names = folder_names(spark, path)
    return sorted(int(n[1:]) for n in names
                  if n[1:].isdigit() and path_kind(spark, f"{path}/{n}/_SUCCESS"))


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of a table that :func:`publish_next` writes, or ``None`` before the first."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path}/v{versions[-1]:06d}") if versions else None


def publish_next(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of a table and return it; readers of earlier versions are not disturbed.

    ``df`` may be derived from the current version. A run that fails leaves
    no complete version, and the next run writes it anew.
    """
    spark = df.sparkSession
    number = max(_versions(spark, path), default=0) + 1
    return publish(df, f"{path}/v{number:06d}")
