"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and its result is written before
the next one reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.decontamination import drop_contaminated
from feedloom.llm.near_duplicates import drop_near_duplicates
from feedloom.llm.packing import pack, write_buckets
from feedloom.llm.quality import drop_low_quality
from feedloom.llm.secrets import redact, scan
from feedloom.llm.shared import stored
from feedloom.session import work_dir
from feedloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents and those of low quality."""
    return drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew."""
    clean = redact(scan(docs, work_dir(spark, "secret-ledger")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing the result of each, the last one in a folder per sequence length."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return write_buckets(STAGES[-1][1](spark, docs, tables_dir), work_dir(spark, "pipeline-sequences"))
