"""Landed text lines as ``(file_name, line_no, value)`` rows.

Two shapes of landed data are supported:

* a lines table (Parquet) that already carries file name and line number;
* a folder of raw headerless text files.  Line numbers are derived without
  moving any file into a single task: every input split counts its rows, a
  small per-split table turns those counts into offsets, and each row adds
  its position within the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kudos.operators.common import join_small
from kudos.sources.tables import read_table

LINE_COLUMNS = ("file_name", "line_no", "value")


def read_lines_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a lines table and keep one row per (file_name, line_no)."""
    return read_table(spark, folder, name).select(*LINE_COLUMNS)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path``, numbering lines from 1 per file.

    Output columns: ``file_path`` (full path, used for ordering), ``file_name``,
    ``line_no`` and ``value``.  ``file_name`` includes the subfolders below
    ``path``, so files of the same name stay apart.  A trailing line terminator does not create an
    extra empty line; blank lines inside a file are kept.
    """
    scan = spark.read.option("recursiveFileLookup", "true").text(path)
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getRawPath()
    below = F.regexp_replace("file_path", r"^[^:/]+:(//[^/]*)?", "")
    below = F.when(below.startswith(f"{root.rstrip('/')}/"), F.substring(below, len(root.rstrip("/")) + 2, 1 << 30))
    folders = F.coalesce(F.regexp_extract(below, "^(.*/)[^/]*$", 1), F.lit(""))
    files = with_file_columns(scan).withColumn("file_name", F.concat(folders, "file_name"))
    return number_lines(files)


def with_file_columns(text: DataFrame) -> DataFrame:
    """File path, name and split start of every row of a text scan."""
    return text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
    )


def number_lines(scanned: DataFrame) -> DataFrame:
    """Add per-file line numbers to rows straight from a text scan.

    ``scanned`` must come directly from the scan (no shuffle in between), with
    the columns of :func:`with_file_columns`, and hold whole files - as a
    batch read or one micro-batch of a file stream does.
    """
    raw = scanned.withColumn("row_id", F.monotonically_increasing_id())
    # Rows of one split are contiguous in one scan task, so their ids are
    # consecutive.  One row per split: its first id and its row count.
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("rows")
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_path",
        "block_start",
        "first_id",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"),
    )
    # The split table has one row per input split (input bytes divided by the
    # split size), so it is broadcast when its checked size allows.
    joined = join_small(raw, offsets, ["file_path", "block_start"], max_rows=500_000)
    return joined.select(
        "file_path",
        "file_name",
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "value",
    )
