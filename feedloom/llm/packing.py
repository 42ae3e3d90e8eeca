"""Packing by power-of-two decomposition.

The tokens of a document are cut into full windows and then into pieces whose
lengths are the powers of two that add up to the rest.  Every piece is a
training sequence of its own, and sequences of one length form a bucket from
which batches are drawn.  So no sequence crosses documents and none needs
padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.tokenizer import token_ids
from feedloom.sources.tables import read_table

PIECES = "doc_id long, start long, length long, doc_tokens long, tokens binary"
ROWS_AT_ONCE = 4096


def piece_lengths(n: int, window: int) -> list[int]:
    """Full windows, then the binary digits of the rest, longest first."""
    rest = n % window
    digits = [1 << bit for bit in reversed(range(window.bit_length())) if rest >> bit & 1]
    return [window] * (n // window) + digits


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece, each a sequence: where it lies in its document, and its tokens.

    ``tokens`` holds little-endian unsigned 32-bit ids.  ``end_id`` closes each
    document, so a null or empty text gives one piece of one token.  Special
    strings inside texts become their special tokens.  Repeated rows are packed
    each on their own, and a null ``doc_id`` stays null.  ``tokenizer`` is the
    path of a byte-level BPE file.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if window & (window - 1):
        raise ValueError(f"the window must be a power of two, not {window}")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = np.append(token_ids(tokenizer, text or ""), end_id).astype("<u4").tobytes()
                total, start = len(data) // 4, 0
                for length in piece_lengths(total, window):
                    rows.append((doc_id, start, length, total, data[4 * start:4 * (start + length)]))
                    start += length
                if len(rows) >= ROWS_AT_ONCE:
                    yield _frame(rows)
                    rows = []
        yield _frame(rows)

    pieces = docs.select("doc_id", "text").mapInPandas(cut, PIECES)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "tokens"])
    return frame.astype({"doc_id": "Int64"})


def write_buckets(pieces: DataFrame, path: str) -> DataFrame:
    """Write sequences as one folder per length, from which batches of equal length are read; returns them all."""
    pieces.write.partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(pieces.columns)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies after packing, with a checksum of its token ids."""
    return packing_report(read_table(spark, tables_dir, "documents"), tokenizer)


def packing_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The layout of packed ``docs``, with a checksum in place of the ids."""
    return pack(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
