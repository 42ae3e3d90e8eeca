"""Personal data in texts: fixed rules plus a character model for what they miss.

The model reads overlapping windows around digits and at signs, without which
none of these kinds of data occurs.  Each character takes its tag from the
window in whose middle half it lies, and equal neighbouring tags across all
windows of a text form one span.  Spans of the fixed rules always stay; the
model adds those that touch none of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.pii_rules import KINDS, find_pii
from feedloom.llm.span_tagger import PADDING, SpanTagger, character_classes
from feedloom.sources.tables import read_table

WINDOW = 48
STRIDE = WINDOW // 2
NEAR = 6  # characters around a digit or at sign that are read as well
TRAINING_DOCS = 2000
TRAINING_WINDOWS = 3000
WINDOWS_AT_ONCE = 4096
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}
SPANS = "array<struct<kind:string,start:int,end:int,model:boolean>>"


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(starts of the middle halves, windows of character classes) that cover all digits and at signs."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    anchors = np.flatnonzero((codes - 48 < 10) | (codes == 64))
    cells = np.unique(np.concatenate([np.maximum(anchors - NEAR, 0), np.minimum(anchors + NEAR, max(0, len(codes) - 1))]) // STRIDE)
    padded = np.full(len(codes) + 2 * WINDOW, PADDING, np.int16)
    padded[STRIDE // 2:STRIDE // 2 + len(codes)] = character_classes(codes)
    return cells * STRIDE, padded[(cells * STRIDE)[:, None] + np.arange(WINDOW)]


def labelled_windows(text: str, spans: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """(windows, tags) of a text whose spans are known."""
    starts, x = windows(text)
    tags = np.zeros(len(text) + 2 * WINDOW, np.int8)
    for kind, start, end in spans:
        tags[start + STRIDE // 2:end + STRIDE // 2] = KINDS.index(kind) + 1
    return x, tags[starts[:, None] + np.arange(WINDOW)]


def train(x: np.ndarray, y: np.ndarray) -> SpanTagger:
    model = SpanTagger(len(KINDS) + 1)
    model.fit(x, y)
    return model


def _model_spans(text: str, starts: np.ndarray, tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Spans from the middle halves of a text's windows, joined across windows."""
    flat = tags[:, STRIDE // 2:STRIDE // 2 + STRIDE].ravel()
    at = (starts[:, None] + np.arange(STRIDE)).ravel()
    breaks = np.flatnonzero((np.diff(flat) != 0) | (np.diff(at) != 1)) + 1
    for a, b in zip([0, *breaks], [*breaks, len(flat)]):
        if a < b and flat[a]:
            kind, start, end = KINDS[flat[a] - 1], int(at[a]), min(int(at[b - 1]) + 1, len(text))
            found = text[start:end].strip()
            start = text.index(found, start)
            digits = sum("0" <= c <= "9" for c in found)
            if digits >= LEAST_DIGITS[kind] and (kind != "email" or "@" in found.strip("@")):
                yield kind, start, start + len(found)


def _sample(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Windows labelled by the fixed rules, from the documents with the smallest ids.

    Both the documents and the windows taken are bounded by parameters.
    """
    last = docs.select("doc_id").orderBy(F.col("doc_id").asc_nulls_last()).limit(TRAINING_DOCS).agg(F.max("doc_id")).first()[0]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"].dropna():
                x, y = labelled_windows(text, find_pii(text))
                yield pd.DataFrame({"x": [r.tobytes() for r in x], "y": [r.tobytes() for r in y]})

    rows = (docs.where(F.col("doc_id") <= last).select("text").mapInPandas(label, "x binary, y binary")
            .orderBy(F.xxhash64("x"), "x").limit(TRAINING_WINDOWS).collect())
    x = np.frombuffer(b"".join(r.x for r in rows), np.int16).reshape(-1, WINDOW)
    return x, np.frombuffer(b"".join(r.y for r in rows), np.int8).reshape(-1, WINDOW)


def detect(docs: DataFrame, model: SpanTagger | None, text: str = "text") -> DataFrame:
    """``docs`` plus ``pii``: the spans in code points, by kind and start.

    Whole texts are read.  A null or empty text has no spans; repeated rows get
    equal ones; an existing ``pii`` column is replaced.
    """
    @F.pandas_udf(SPANS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out, waiting, size = [], [], 0
            for t in texts:
                t = t or ""
                out.append([(*s, False) for s in find_pii(t)])
                if model and t:
                    starts, x = windows(t)
                    if len(x):
                        waiting.append((len(out) - 1, t, starts, x))
                        size += len(x)
                if size >= WINDOWS_AT_ONCE:
                    _add_model_spans(model, waiting, out)
                    waiting, size = [], 0
            _add_model_spans(model, waiting, out)
            yield pd.Series([[dict(zip(("kind", "start", "end", "model"), s)) for s in spans] for spans in out])

    return docs.withColumn("pii", search(text))


def _add_model_spans(model: SpanTagger | None, waiting: list[tuple], out: list[list]) -> None:
    if not waiting:
        return
    x = np.concatenate([w[3] for w in waiting])
    tags = np.concatenate([model.decode(x[a:a + WINDOWS_AT_ONCE]) for a in range(0, len(x), WINDOWS_AT_ONCE)])
    done = 0
    for i, text, starts, own in waiting:
        base = sorted((start, end) for _, start, end, _ in out[i])
        ends = np.maximum.accumulate([end for _, end in base]) if base else []
        added = []
        for kind, start, end in _model_spans(text, starts, tags[done:done + len(own)]):
            before = np.searchsorted([s for s, _ in base], end)
            if not before or ends[before - 1] <= start:
                added.append((kind, start, end, True))
        out[i] = sorted(out[i] + added, key=lambda s: (KINDS.index(s[0]), s[1]))
        done += len(own)


def document_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    x, y = _sample(docs)
    return pii_report(detect(docs, train(x, y) if len(x) else None))


def pii_report(found: DataFrame) -> DataFrame:
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("pii", lambda s: ~s["model"])
    def count(kind: str):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("pii").alias("spans"))
