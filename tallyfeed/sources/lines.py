"""Incoming line files: one row per line, numbered in arrival order.

File names sort in arrival order, so a line's position is its rank by file
name and place in the file. Files of any size are numbered in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.operators.ordered import ordered_scan, positions


def number_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line_no", out_col: str = "seq") -> DataFrame:
    """Adds ``seq``, the 0-based position in (file, line) order."""
    return positions(lines, [file_col, line_col], out_col)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads text files as (file_name, line_no, value) with 1-based line numbers.

    A line ends at a line feed, a carriage return or both together. In a folder
    partitioned by ``file_name`` that column names the files; elsewhere their
    paths do. Spark splits large files into blocks read by different tasks; rows
    keep file order within a block, so blocks and rows in them order a file.
    """
    files = spark.read.text(path)
    named = "file_name" in files.columns
    if named:
        # Read as numbers, which Spark would make of them, names such as 0010 and 2 would change places.
        files = spark.read.schema("value string, file_name string").text(path)
    name = F.col("file_name") if named else F.col("_metadata.file_path")
    raw = files.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    numbered = ordered_scan(raw, ["_path", "_block", "_id"], [("count", None, "_before")], group_cols=["file_name"])
    return numbered.select("file_name", (F.col("_before") + 1).alias("line_no"), "value")
