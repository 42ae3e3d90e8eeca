"""Web archives: writing pages as WARC records and reassembling them.

A payload travels in chunked transfer framing.  A message longer than a
segment goes on in continuation records, which name the first record, count
up, and end with the total length.  Reading groups the segments by the record
they continue, puts them in order, checks the total, and takes the framing off.

Archives are written and read with Spark's text source: every record starts
with the version line, which therefore separates records.  The writer never
lets the version occur in a payload, where it ends a chunk in the middle of it,
nor at the end of a header.  Compressed files cannot be split, so each holds a
bounded number of records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.shared import join_heavy
from feedloom.session import work_dir
from feedloom.sources.tables import read_table

VERSION = b"WARC/1.1"
REVISIT_BYTES = 100  # smaller payloads are cheaper to keep than to refer to
CHUNK_BYTES = 8192
FILE_RECORDS = 32768  # of at most one segment each
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORDS = ("record_id string, page_id long, type string, refers_to long, digest string, "
           "origin_id string, segment int, total long, complete boolean, block binary")


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing, which stands between the halves of each WARC version in it."""
    parts = re.split(b"(?<=WARC)(?=/1\\.1)", payload)
    chunks = [p[i:i + CHUNK_BYTES] for p in parts for i in range(0, len(p), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def dechunked(message: bytes) -> bytes:
    """The payload of an HTTP message, its chunked framing taken off."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    # A value's last space means nothing, but keeps the line from looking like a new record.
    values = {k: f"{v} " if str(v).endswith(VERSION.decode()) else v for k, v in fields.items() if v is not None}
    head = "".join(f"{k}: {v}\r\n" for k, v in values.items())
    return VERSION + f"\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _page_records(row, segment_bytes: int) -> Iterator[bytes]:
    fields = {"WARC-Type": row.type, "WARC-Record-ID": f"<{row.record_id}>",
              "WARC-Page-ID": None if pd.isna(row.page_id) else int(row.page_id),
              "WARC-Target-URI": re.sub(r"[\r\n]+", " ", row.url or ""),
              "WARC-Payload-Digest": f"sha256:{row.digest}"}
    if row.type == "revisit":
        yield _record(fields | {"WARC-Refers-To-Page-ID": int(row.refers_to)}, HTTP_HEAD)
        return
    message = HTTP_HEAD + chunked(row.payload)
    cuts = range(0, len(message), segment_bytes)
    for n, at in enumerate(cuts, 1):
        block = message[at:at + segment_bytes]
        if n == 1:
            yield _record(fields | {"WARC-Segment-Number": 1 if len(cuts) > 1 else None}, block)
        else:
            yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{row.record_id}-{n}>",
                           "WARC-Segment-Origin-ID": f"<{row.record_id}>", "WARC-Segment-Number": n,
                           "WARC-Segment-Total-Length": len(message) if n == len(cuts) else None}, block)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 16384) -> None:
    """Write ``page_id``, ``url`` and ``html`` as compressed archives under ``path``.

    Of equal payloads of at least 100 bytes the one with the smallest
    ``page_id`` is stored and the others refer to it.  A null html is an empty
    payload.  Repeated rows with one id and payload are all stored, and rows
    without an id are stored unless an equal payload has one.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    shared = (pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"))
    typed = join_heavy(pages, shared, "digest", pages.count(), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first").isNull() | F.col("first").eqNullSafe(F.col("page_id")), "response")
        .otherwise("revisit").alias("type"),
        F.col("first").alias("refers_to"),
        F.concat(F.lit("urn:page:"), F.monotonically_increasing_id()).alias("record_id"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples():
                # The text sink adds the last line feed.
                out += [r[:-1] for r in _page_records(row, segment_bytes)]
            yield pd.DataFrame({"record": out})

    (typed.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _parsed(raw: bytes) -> tuple:
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
    length = int(fields["Content-Length"])

    def number(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return (fields["WARC-Record-ID"], number("WARC-Page-ID"), fields["WARC-Type"],
            number("WARC-Refers-To-Page-ID"), fields.get("WARC-Payload-Digest", "").removeprefix("sha256:"),
            fields.get("WARC-Segment-Origin-ID"), number("WARC-Segment-Number"),
            number("WARC-Segment-Total-Length"), len(rest) >= length, rest[:length])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path`` with its header fields and block.

    ``complete`` is false where a block ends before its stated length.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frame = pd.DataFrame([_parsed(raw) for raw in batch["value"]], columns=names)
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64", "segment": "Int32", "total": "Int64"})

    lines = spark.read.option("lineSep", f"{VERSION.decode()}\r\n").text(path).where("value != ''")
    return lines.select(F.col("value").cast("binary")).mapInPandas(parse, RECORDS)


def reassemble(records: DataFrame) -> DataFrame:
    """One row per response or revisit with its ``payload``; null for a revisit.

    ``intact`` tells whether all segments are there, their lengths add up to the
    stated total, and the payload has the stated digest.
    """
    plain = records.where("segment is null").select(
        "page_id", "type", "refers_to", "digest", F.col("block").alias("message"), F.col("complete").alias("whole"))
    segments = records.where("segment is not null").withColumn("origin", F.coalesce("origin_id", "record_id"))
    parts = F.sort_array(F.collect_list(F.struct("segment", "complete", "block")))
    joined = segments.groupBy("origin").agg(
        *[F.max(c).alias(c) for c in ("page_id", "refers_to", "digest", "total")], parts.alias("parts"))
    # Joined as strings, which hold the bytes as they are.
    message = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    joined = joined.select(
        "page_id", F.lit("response").alias("type"), "refers_to", "digest", message.alias("message"),
        (F.forall("parts", lambda p: p["complete"]) & (F.col("parts")[F.size("parts") - 1]["segment"] == F.size("parts"))
         & (F.octet_length(message) == F.col("total"))).alias("whole"))

    @F.pandas_udf("binary")
    def payload(messages: pd.Series, whole: pd.Series) -> pd.Series:
        return pd.Series([dechunked(m) if ok else None for m, ok in zip(messages, whole)], dtype=object)

    whole = F.coalesce("whole", F.lit(False))
    pages = plain.unionByName(joined).withColumn("payload", payload("message", whole & (F.col("type") == "response")))
    intact = whole & ((F.col("type") == "revisit") | F.coalesce(F.sha2("payload", 256) == F.col("digest"), F.lit(False)))
    return pages.select("page_id", "type", "refers_to", "digest", "payload", intact.alias("intact"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report what each record holds.

    The size of a revisited payload is that of the response it refers to.
    """
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return archive_report(reassemble(read_records(spark, path)))


def archive_report(pages: DataFrame) -> DataFrame:
    """Payload size and digest, type and reference of each archived page; a damaged record is an error."""
    damaged = F.raise_error(F.concat(F.lit("damaged record of page "), F.coalesce(F.col("page_id").cast("string"), F.lit("?"))))
    pages = pages.select(
        "page_id", "type", "refers_to",
        F.when(F.col("intact"), F.octet_length("payload")).otherwise(damaged.cast("int")).cast("long").alias("size"),
        F.when(F.col("type") == "response", F.sha2("payload", 256)).otherwise(F.col("digest")).alias("digest"))
    originals = (pages.where("type = 'response'").groupBy("page_id", "digest").agg(F.max("size").alias("full"))
                 .select(F.col("page_id").alias("refers_to"), "digest", "full"))
    revisits = pages.where("type = 'revisit'").join(originals, ["refers_to", "digest"], "left")
    columns = ["page_id", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type")]
    return (pages.where("type = 'response'").select(*columns, F.col("size").alias("payload_bytes"), F.lit(None).cast("long").alias("refers_to"))
            .unionByName(revisits.select(*columns, F.col("full").alias("payload_bytes"), "refers_to"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
