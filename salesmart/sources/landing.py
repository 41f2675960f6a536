"""Landed text files read as numbered lines, in parallel.

Spark's text source splits large files across tasks but does not number lines.
Line numbers are rebuilt exactly from the scan itself: inside one file split the
rows arrive in file order with consecutive ``monotonically_increasing_id``
values, and each line belongs to the split where it starts. A small aggregate
per split (first id, line count) plus a running sum over the splits of each file
gives every line its number without reading any file whole in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.sources.shared import stored

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")


def _path_without_scheme(root: str) -> str:
    return _SCHEME.sub("", root).rstrip("/")


def relative_name(path_col, root: str):
    """The part of a file URI after ``root``: the file's name inside the landing folder."""
    base = _path_without_scheme(root) + "/"
    # Paths come as URIs, in which a plus sign stands for itself.
    path_col = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    start = F.locate(base, path_col) + F.lit(len(base))
    found = F.locate(base, path_col)
    return F.when(found > 0, path_col.substr(start, F.lit(1 << 30))).otherwise(path_col)


def split_table(raw: DataFrame) -> DataFrame:
    """One row per file split: first position id, line count, lines in earlier
    splits of the same file, and the split's first line."""
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_seq").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by("line", "_seq").alias("_first_line"),
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def number_lines(raw: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    """Adds ``line_no`` (from 1, per file) to rows of a text scan.

    ``raw`` must carry ``_path`` and ``_block`` (the file and the split start
    offset from the scan's ``_metadata``) and ``_seq`` (a
    ``monotonically_increasing_id`` taken in the same scan).

    The lines stay where they are: each split brings two numbers, 16 bytes for
    128 MB of text at the usual split size, so 100 TB need a broadcast of 13 MB.
    """
    splits = split_table(raw) if splits is None else splits
    split = F.xxhash64("_path", "_block").alias("_split")
    shifts = splits.select(split, (F.col("_before") - F.col("_first") + 1).alias("_shift"))
    joined = raw.select("*", split).join(F.broadcast(shifts), "_split")
    return joined.withColumn("line_no", F.col("_seq") + F.col("_shift")).drop("_split", "_shift")


def first_lines(splits: DataFrame) -> DataFrame:
    """Line 1 of every file, taken from the split table (one row per file)."""
    return splits.where(F.col("_block") == 0).select(
        "_path", F.lit(1).cast("long").alias("line_no"), F.col("_first_line").alias("line")
    )


def file_columns(reader_df: DataFrame) -> DataFrame:
    """The file, split start and text of each line of a text read (batch or stream)."""
    return reader_df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def scan_lines(reader_df: DataFrame) -> DataFrame:
    """Selects the scan columns that :func:`number_lines` needs from a text read.

    The position id must be taken directly over the scan, so that rows of one
    split get consecutive ids in file order.
    """
    return file_columns(reader_df).withColumn("_seq", F.monotonically_increasing_id())


def read_lines_and_heads(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Every line of every file under ``root`` and, separately, each file's line 1.

    Both are (file_name, line_no, line). The first lines come from the same
    per-split aggregate that numbers the lines, so reading headers costs no
    second pass over the files. Lines are split on line feeds only, so a
    carriage return before the line feed stays in ``line``; a byte-order mark at
    the start of a file is dropped by the reader. ``file_name`` is the path
    relative to ``root``.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    # Stored once: a second scan could cut the files elsewhere and lose lines.
    raw = stored(scan_lines(reader), "landed-lines")
    splits = stored(split_table(raw), "landed-splits")
    name = relative_name(F.col("_path"), root).alias("file_name")
    lines = number_lines(raw, splits).select(name, "line_no", "line")
    heads = first_lines(splits).select(name, "line_no", "line")
    return lines, heads


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: (file_name, line_no, line)."""
    return read_lines_and_heads(spark, root)[0]
