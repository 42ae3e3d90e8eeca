"""A copy of the raw feed without personal data, which is ingested like the original."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.redaction import redact_line
from feedloom.operators import classify as C
from feedloom.session import work_dir
from feedloom.sinks import fs
from feedloom.sinks.tables import written
from feedloom.sources import tables

NO_LIMIT = 2 ** 31  # no line is as long, so long ones are parsed too


def _redacted(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for raw, is_json, opens_file in batches:
        rows = [(None, 0, 0) if r is None else redact_line(bytes(r), j, o) for r, j, o in zip(raw, is_json, opens_file)]
        yield pd.DataFrame(rows, columns=["raw", "emails", "cpfs"])


def redact_lines(lines: DataFrame) -> DataFrame:
    """Feed lines with masked ``raw`` bytes, plus ``emails`` and ``cpfs``, the numbers of replacements.

    Only lines that can hold a match leave the JVM: those with an at sign, the
    dots of a taxpayer number, or an escape that may stand for one of these.
    """
    C.enable_duplicate_keys(lines.sparkSession)
    parsed = C.parse(C.scan(lines, NO_LIMIT), NO_LIMIT)
    suspect = F.col("text").rlike(r"@|\p{Nd}\.\p{Nd}{3}\.\p{Nd}{3}-|\\u")
    redacted = F.pandas_udf(_redacted, "raw binary, emails int, cpfs int")
    found = parsed.select(*lines.columns, redacted(
        F.when(suspect, F.col("raw")), F.col("_shape").isin("object", C.NOT_OBJECT), F.col("byte_offset") == 0).alias("_found"))
    kept = [F.coalesce("_found.raw", "raw").alias("raw") if c == "raw" else F.col(c) for c in lines.columns]
    return found.select(*kept, "_found.emails", "_found.cpfs")


def write_deliveries(lines: DataFrame, files: DataFrame, path: str) -> None:
    """Write each delivery as JSON Lines in a folder of its own.

    Lines are dealt by delivery and place, so several tasks share a large
    delivery; its parts, in name order, are the file.  One without lines is empty.
    """
    lines.repartitionByRange("file_id", "byte_offset").sortWithinPartitions("file_id", "byte_offset") \
        .select("file_id", F.col("raw").cast("string").alias("value")).write.partitionBy("file_id").option("lineSep", "\n").text(path)
    for row in files.join(lines, "file_id", "left_anti").select("file_id").collect():
        fs.touch(lines.sparkSession, f"{path}/file_id={row.file_id}/part-empty.txt")


def shareable_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed without e-mail addresses and taxpayer numbers; returns its lines and what was replaced."""
    lines = written(redact_lines(tables.feed_lines(spark, tables_dir)), "shareable_lines")
    write_deliveries(lines, tables.feed_files(spark, tables_dir), work_dir(spark, "shareable_feed"))
    return lines.select("line_id", "raw", "emails", "cpfs")
