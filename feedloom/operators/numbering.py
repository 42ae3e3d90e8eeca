"""Line numbers within files, without moving any file into a single task.

A file may hold a large share of all lines, so a window over the whole file is
not an option.  Instead each line falls into a byte range of its file
(``byte_offset div bucket_bytes``).  A partial aggregate counts lines per range;
a running sum over those counts (a few rows per file) gives the lines before
each range; a window per range numbers the lines inside it.  No task ever holds
more than one byte range, and only three narrow columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BYTES = 1 << 25


def number_lines(lines: DataFrame, bucket_bytes: int = DEFAULT_BUCKET_BYTES) -> DataFrame:
    """(line_id, file_id, line_no, lines_in_file) for rows of (line_id, file_id, byte_offset).

    ``line_no`` is 1 plus the number of lines of the same file with a smaller
    offset; ``lines_in_file`` is the file's line count.
    """
    narrow = lines.select(
        "line_id", "file_id", "byte_offset",
        F.floor(F.col("byte_offset") / F.lit(bucket_bytes)).cast("bigint").alias("bucket"),
    )
    counts = narrow.groupBy("file_id", "bucket").agg(F.count(F.lit(1)).alias("n"))
    in_file = Window.partitionBy("file_id")
    before = Window.partitionBy("file_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = counts.select(
        "file_id", "bucket",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(in_file).alias("lines_in_file"),
    )
    in_bucket = Window.partitionBy("file_id", "bucket").orderBy("byte_offset", "line_id")
    ranked = narrow.withColumn("rn", F.row_number().over(in_bucket))
    return ranked.join(prefix, ["file_id", "bucket"]).select(
        "line_id", "file_id",
        (F.col("before") + F.col("rn")).cast("bigint").alias("line_no"),
        F.col("lines_in_file").cast("bigint").alias("lines_in_file"),
    )


def with_line_numbers(df: DataFrame, numbers: DataFrame) -> DataFrame:
    """Attach ``line_no`` from :func:`number_lines` output to rows keyed by line_id."""
    return df.join(numbers.select("line_id", "line_no"), "line_id")
