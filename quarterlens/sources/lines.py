"""Lines of text files below a folder, with their path and line number.

Spark cuts large files into splits that different tasks read, so no task knows how many lines came before
its own. Lines are numbered inside each split first; then the line counts of earlier splits of the same file
are added. No task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def root_of(spark: SparkSession, folder: str) -> str:
    """The path of ``folder`` inside its file system, without a trailing slash."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/")


def relative_path(root: str) -> Column:
    """Path of the file that a row comes from, below ``root``."""
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(whole, F.instr(whole, f"{root}/") + len(root) + 1, F.length(whole))


def text_rows(reader, folder: str, glob: str, root: str) -> DataFrame:
    """Raw lines of the files whose name matches ``glob``, from a batch or a stream reader: path, block, line."""
    rows = reader.option("recursiveFileLookup", True).option("pathGlobFilter", glob).option("lineSep", "\n").text(folder)
    return rows.select(relative_path(root).alias("path"), F.col("_metadata.file_block_start").alias("block"),
                       F.regexp_replace("value", "\r$", "").alias("line"))


def number_lines(rows: DataFrame) -> DataFrame:
    """``path``, ``line_no`` from 1, and ``line``, from rows of :func:`text_rows` as they were read."""
    placed = rows.withColumn("_at", F.monotonically_increasing_id())
    blocks = placed.groupBy("path", "block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return placed.join(starts, ["path", "block"]).select("path", (F.col("_at") + F.col("_offset")).cast("int").alias("line_no"), "line")


def read_lines(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """``path`` (below ``folder``), ``line_no`` and ``line`` of every file whose name matches ``glob``.

    Lines end with LF or CRLF, which is not part of them; empty lines count."""
    return number_lines(text_rows(spark.read, folder, glob, root_of(spark, folder)))
