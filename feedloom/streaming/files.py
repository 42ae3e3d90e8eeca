"""JSON Lines files published as they land, as a stream that goes on where it stopped.

The stream's source is the listing of a folder, so it never reads a file's bytes
itself; empty files publish nothing.  Each micro-batch is a run of the batch job
over its new files.  The checkpoint records which files a batch covers: a batch
that was cut off is run again over the same files, and readers take the newest
complete run of each batch, so no file is lost or published twice.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.schema import FeedSchema
from feedloom.plans.clubs import CLUB_SCHEMA, Feed
from feedloom.plans.publish import latest_run, read_run, read_run_stats, run_pipeline
from feedloom.plans.quality import RUN_COUNTERS
from feedloom.sinks import fs
from feedloom.sources.files import read_jsonl_files

LISTING = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


class FileStream:
    """Publishes the files that land in ``source_dir`` under ``output_dir``, as ``schema`` says."""

    def __init__(self, spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                 schema: FeedSchema = CLUB_SCHEMA):
        self.spark = spark
        self.source_dir = source_dir
        self.batches_dir = f"{output_dir.rstrip('/')}/batches"
        self.checkpoint_dir = checkpoint_dir
        self.schema = schema

    def run_available(self, max_files_per_trigger: int = 1000) -> None:
        """Publish every file that has landed so far, then stop."""
        files = (self.spark.readStream.format("binaryFile").schema(LISTING).option("recursiveFileLookup", "true")
                 .option("maxFilesPerTrigger", max_files_per_trigger).load(self.source_dir).select("path"))
        (files.writeStream.foreachBatch(self.publish).option("checkpointLocation", self.checkpoint_dir)
         .trigger(availableNow=True).start().awaitTermination())

    def publish(self, files: DataFrame, batch_id: int) -> None:
        """One micro-batch, of at most ``max_files_per_trigger`` files; only the first that publishes has headers."""
        # Characters that would make a pattern of a path are taken as they are.
        paths = [re.sub(r"([\\*?{}\[\]])", r"\\\1", row.path) for row in files.collect()]
        if paths:
            feed = Feed(*read_jsonl_files(self.spark, paths), schema=self.schema)
            batch = f"batch={batch_id:012d}"
            first = min([batch, *fs.list_dirs(self.spark, self.batches_dir)])
            run_pipeline(feed, f"{self.batches_dir}/{batch}", header=batch == first)

    def runs(self) -> list[str]:
        """The newest complete run of each batch, in order."""
        found = [latest_run(self.spark, f"{self.batches_dir}/{batch}") for batch in fs.list_dirs(self.spark, self.batches_dir)]
        return [run for run in found if run]

    def read(self) -> DataFrame:
        """``output`` and ``record`` of everything published so far, each header once."""
        return reduce(DataFrame.unionByName, [read_run(self.spark, run, self.schema) for run in self.runs()])

    def counters(self) -> DataFrame:
        """The run counters of all batches together."""
        every = reduce(DataFrame.unionByName, [read_run_stats(self.spark, run) for run in self.runs()])
        return every.agg(*[F.sum(c).alias(c) for c in RUN_COUNTERS])
