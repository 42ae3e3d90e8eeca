"""Exact copies of texts, by polynomial fingerprints that can be put together.

The fingerprint of a text is its bytes as the digits of a number, taken modulo
two primes.  That of two parts follows from those of the parts and the length
of the first, so a text is hashed chunk by chunk, however long it is.

Equal fingerprints only suggest equal texts.  So the texts that share one are
compared chunk by chunk: at each place the least and the greatest chunk must be
the same.  Both are found by partial aggregation before rows are dealt anew for
the fingerprints with the most rows, so however many copies a text has, they
leave a task as one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.shared import join_heavy, stored
from feedloom.sources.tables import read_table

PRIMES = np.array([2_147_483_647, 2_147_483_629])  # the two largest below 2^31
BASES = np.array([1_103_515_245, 1_664_525_133])
HASHED_BYTES = 8192  # sums of so many bytes times 31-bit powers stay exact in floating point
COMPARED_BYTES = 1 << 20
# Only the letters A to Z change.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def _power(n: int) -> np.ndarray:
    """The bases to the power of ``n``."""
    return np.array([pow(int(b), n, int(p)) for b, p in zip(BASES, PRIMES)])


def _powers() -> np.ndarray:
    out = np.ones((HASHED_BYTES, 2), np.int64)
    for i in range(1, HASHED_BYTES):
        out[i] = out[i - 1] * BASES % PRIMES
    return out.astype(np.float64)


POWERS = _powers()
SHIFT = _power(HASHED_BYTES)


def joined(first: np.ndarray, length: int, second: np.ndarray) -> np.ndarray:
    """The fingerprint of two parts behind each other, the first of ``length`` bytes."""
    shift = SHIFT if length == HASHED_BYTES else _power(length)
    return (first + shift * second) % PRIMES


def fingerprint(data: np.ndarray) -> np.ndarray:
    """The fingerprint of bytes: those of their chunks, joined from the last to the first."""
    out = np.zeros(2, np.int64)
    for start in reversed(range(0, len(data), HASHED_BYTES)):
        chunk = data[start:start + HASHED_BYTES].astype(np.float64)
        out = joined((chunk @ POWERS[:len(chunk)]).astype(np.int64) % PRIMES, HASHED_BYTES, out)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text in lower case, as bytes, with its fingerprint."""
    for batch in batches:
        texts = batch.column("text")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        lower = LOWER[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]] if data else np.empty(0, np.uint8)
        ends = ends - ends[0]
        prints = np.array([fingerprint(lower[a:b]) for a, b in zip(ends[:-1], ends[1:])], np.int64).reshape(-1, 2)
        data = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(lower)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), data, pa.array(prints[:, 0] << 31 | prints[:, 1])], ["doc_id", "data", "print"])


def _differing(rows: DataFrame, prints: list[str]) -> DataFrame:
    """Fingerprints of more than one text, by comparing chunks at the same place."""
    chunks = rows.select(*prints, F.posexplode(F.transform(
        F.sequence(F.lit(0), F.expr(f"bytes div {COMPARED_BYTES}")),
        lambda i: F.substring("data", i.cast("int") * COMPARED_BYTES + 1, F.lit(COMPARED_BYTES)))).alias("place", "chunk"))
    ends = chunks.groupBy(*prints, "place").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
    return ends.where("least != greatest").select(*prints).distinct()


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its text in lower case.

    Texts are equal if they are identical once A to Z are in lower case; a null
    text is empty.  Of equal texts the row with the largest ``doc_id`` is kept,
    exactly one even if that id repeats or is missing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("string").alias("text"))
    # Binary columns arrive with 32-bit offsets, as the fingerprints expect.
    hashed = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(_fingerprints, "doc_id long, data binary, print long")
    rows = stored(hashed.select(F.monotonically_increasing_id().alias("row"), "doc_id", "data", F.octet_length("data").alias("bytes"),
                                "print", F.sha2("data", 256).alias("text_sha256")), "fingerprints")

    prints = ["bytes", "print"]
    last = F.max(F.struct("doc_id", "row")).alias("last")
    shared = rows.groupBy(*prints).agg(F.count("*").alias("n"), last)
    groups = stored(shared.where("n > 1").select(*prints, "n"), "shared-fingerprints")
    # Fewer than a thousand fingerprints can each have over a thousandth of all rows.
    total = rows.count()
    heavy = F.broadcast(groups.where(F.col("n") * 1000 > total))
    differing = stored(_differing(rows.join(heavy, prints, "left_semi"), prints).unionByName(
        _differing(rows.join(heavy, prints, "left_anti").join(groups, prints, "left_semi"), prints)), "collisions")
    narrow = ["row", "doc_id", *prints, "text_sha256"]
    key = F.struct(*prints).alias("key")

    def with_group(members: DataFrame) -> DataFrame:
        return join_heavy(members.select(*narrow, key), shared.select(key, "n", "last"), "key", total).select(*narrow, "n", "last")

    if differing.isEmpty():
        members = with_group(rows)
    else:
        # Different texts with one fingerprint are told apart by the texts themselves.
        collided = rows.join(differing, prints, "left_semi")
        members = with_group(rows.join(differing, prints, "left_anti")).unionByName(
            collided.join(collided.groupBy(*prints, "data").agg(F.count("*").alias("n"), last), [*prints, "data"]).select(*narrow, "n", "last"))
    return members.select("doc_id", F.col("last.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                          (F.col("last.row") == F.col("row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of them stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
