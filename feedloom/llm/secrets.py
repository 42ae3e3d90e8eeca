"""Secret scanning with an incremental ledger of blobs.

Every version of every file is known by the digest of its content.  The ledger
holds, for each digest and rule version scanned so far, what was found.  A new
scan reads only the contents that the ledger lacks, once each however many
paths share them, and then joins the findings back to all paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.shared import join_heavy
from feedloom.session import work_dir
from feedloom.sinks import fs
from feedloom.sources.tables import read_table

RULE_VERSION = 1
KINDS = ("assign", "access", "hex", "private_key", "service_token")
PATTERNS = {
    "assign": re.compile(r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"),
    "private_key": re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )?PRIVATE KEY-----"),
    "service_token": re.compile(r"(?a)\b(?:gh[opsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{24,})"),
}
SHORTEST_VALUE = 6
FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def find_secrets(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, rank of kind, kind, end) of each secret, in code points, by start and kind."""
    found = [(m.start(), rank, kind, m.end())
             for rank, kind in enumerate(KINDS) for m in PATTERNS[kind].finditer(text or "")
             if kind != "assign" or len(m[1]) >= SHORTEST_VALUE]
    return sorted(found)


def scan(versions: DataFrame, ledger: str, rule_version: int = RULE_VERSION) -> DataFrame:
    """``versions`` plus ``findings``, scanning only contents new to ``ledger``.

    ``versions`` has a ``text`` and any other columns, such as path and commit.
    ``ledger`` is a folder, made at the first scan; running a scan again adds
    nothing to it.  A null text counts as empty.  Repeated rows stay repeated.
    """
    spark = versions.sparkSession
    columns = [c for c in versions.columns if c != "findings"]
    digest = max([c for c in columns if c.startswith("blob")], default="blob", key=len) + "_digest"  # a name of its own
    blob = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    keyed = versions.select(*columns, blob.alias(digest))
    unseen = versions.select(blob.alias("blob"), "text")
    if fs.exists(spark, f"{ledger}/_SUCCESS"):
        known = spark.read.parquet(ledger).where(F.col("rule_version") == rule_version)
        unseen = unseen.join(known.select("blob"), "blob", "left_anti")

    @F.pandas_udf(FINDINGS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("start", "rank", "kind", "end"), f)) for f in find_secrets(t)] for t in texts])

    (unseen.dropDuplicates(["blob"])
     .select("blob", F.lit(rule_version).alias("rule_version"), search("text").alias("findings"))
     .write.mode("append").parquet(ledger))
    # Blobs without findings are most of the ledger; the join leaves them out.
    known = spark.read.parquet(ledger).where((F.col("rule_version") == rule_version) & (F.size("findings") > 0))
    paths = keyed.groupBy(digest).agg(F.count("*").alias("n"))
    findings = known.select(F.col("blob").alias(digest), "findings").dropDuplicates([digest]).join(paths, digest)
    found = join_heavy(keyed, findings, digest, keyed.count(), "left")
    return found.select(*columns, F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where secrets lie in each document, with counts by kind."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return secret_report(scan(docs, work_dir(spark, "secret-ledger")))


def secret_report(found: DataFrame) -> DataFrame:
    def listed(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda f: f["rank"] < 3)
    return found.select("doc_id", *[count(k) for k in KINDS[:3]],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("findings").alias("spans"))


def redact(found: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Scanned rows with each secret in ``text`` replaced by ``mark``; overlapping secrets become one."""
    @F.pandas_udf("string")
    def cover(texts: pd.Series, findings: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, findings):
            parts, at = [], 0
            for f in spans:
                if f["start"] >= at:
                    parts += [text[at:f["start"]], mark]
                at = max(at, f["end"])
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    # Python reads every text that it is given, so clean ones are kept from it.
    has_secrets = F.size("findings") > 0
    covered = cover(F.when(has_secrets, F.col("text")), "findings")
    return found.withColumn("text", F.when(has_secrets, covered).otherwise(F.col("text")))
