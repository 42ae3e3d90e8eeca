"""Aligning the tokens that two tokenizers give for the same texts.

Which bytes a token covers is a row of a sparse matrix of tokens by bytes.  With
A and B as those matrices of the two tokenizers, the entry of A times B
transposed for two tokens is the number of bytes that both cover, so its
entries are the links between overlapping tokens.  Where tokens of both end
together, a group of tokens ends; matrices of tokens by groups give in the same
way the links between tokens that share a group.

The matrices are held in compressed rows and multiplied row by row, each row of
the product being the sum of the rows of the second matrix that a row of the
first one names.  Texts lie behind each other in one matrix, since no token
reaches from one into the next.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.shared import stored
from feedloom.llm.tokenizer import load, token_ids
from feedloom.sources.tables import read_table

BYTES_AT_ONCE = 250_000
PAIRS_AT_ONCE = 4_000_000  # id pairs that a task holds at a time
PAIR = 1 << 32  # a pair of ids (a, b) is the number a * PAIR + b


class Rows(NamedTuple):
    """A sparse matrix of zeros and ones in compressed rows: row ``i`` has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def covered(sizes: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens of these sizes behind each other."""
    starts = _starts(sizes)
    return Rows(starts, np.arange(starts[-1]))


def covering(sizes: np.ndarray) -> Rows:
    """The same matrix transposed: bytes by tokens."""
    return Rows(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(sizes)), sizes))


def product(first: Rows, second: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of each entry of ``first`` times ``second``, row by row.

    The columns of each sum must come in order, as those of intervals do, so
    that equal ones are neighbours and add up.
    """
    sizes = np.diff(second.starts)[first.columns]
    ends = np.cumsum(sizes)
    columns = second.columns[np.arange(ends[-1] if len(ends) else 0) + np.repeat(second.starts[first.columns] - ends + sizes, sizes)]
    rows = np.repeat(np.repeat(np.arange(len(first.starts) - 1), np.diff(first.starts)), sizes)
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    at = np.flatnonzero(new)
    return rows[at], columns[at], np.diff(np.append(at, len(rows)))


class Vocabulary(NamedTuple):
    """Bytes and sizes of the tokens of both vocabularies, and their ids as text with what can follow them."""

    second: sentencepiece.SentencePieceProcessor
    tokens: tuple[list[bytes], list[bytes]]
    sizes: tuple[np.ndarray, np.ndarray]
    labels: np.ndarray
    stored: str  # the type of stored ids


@lru_cache(maxsize=2)
def vocabulary(first: str, second: str) -> Vocabulary:
    _, ranks, _ = load(first)
    pieces = sentencepiece.SentencePieceProcessor(model_file=second)
    a = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        a[i] = token
    b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
         for i, p in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]
    labels = np.array([f"{i}{end}" for i in range(max(len(a), len(b))) for end in ",|;"], object)
    return Vocabulary(pieces, (a, b), tuple(np.array([len(t) for t in side]) for side in (a, b)), labels, "<u2" if max(len(a), len(b)) <= 1 << 16 else "<u4")


def slices(sizes: np.ndarray, most: int = BYTES_AT_ONCE) -> Iterator[slice]:
    """Neighbouring texts of about ``most`` bytes together; a longer one stands alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if len(sizes):
        yield slice(start, len(sizes))


def _groups(vocab: Vocabulary, a: list[np.ndarray], b: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Per text: its number of groups, of links within groups, and the digest of its groups."""
    ids = np.concatenate(a), np.concatenate(b)
    ends = tuple(np.cumsum(sizes[i]) for sizes, i in zip(vocab.sizes, ids))
    last = tuple(np.isin(own, other, assume_unique=True) for own, other in (ends, ends[::-1]))
    group = tuple(np.cumsum(x) - x for x in last)
    count = int(last[0].sum())
    # Tokens by groups for one side, groups by tokens for the other: a row of their product has as many
    # entries as its group has tokens on the other side, so the links can be counted without making them.
    members = tuple(np.bincount(g, minlength=count) for g in group)
    links = members[1][group[0]]
    before = tuple(_starts(m) for m in members)
    labels = np.empty(len(ids[0]) + len(ids[1]), object)
    labels[np.arange(len(ids[0])) + before[1][group[0]]] = vocab.labels[3 * ids[0].astype(np.int64) + last[0]]
    labels[np.arange(len(ids[1])) + before[0][group[1] + 1]] = vocab.labels[3 * ids[1].astype(np.int64) + 2 * last[1]]
    cuts = tuple(_starts(np.array([len(x) for x in side])) for side in (a, b))
    where = cuts[0] + cuts[1]
    digests = [hashlib.sha256("".join(labels[s:e])[:-1].encode()).hexdigest() if e > s else "" for s, e in zip(where, where[1:])]
    return np.diff(_starts(last[0])[cuts[0]]), np.diff(_starts(links)[cuts[0]]), digests


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The token ids ``a`` and ``b`` of each text with its groups.

    ``first`` is the path of a byte-level BPE file, which encodes a space and
    the text, ``second`` that of a SentencePiece model, which adds the space
    itself.  Special strings are plain text.  Null and empty texts, and those
    whose tokens do not add up to the text's own bytes, have no tokens.  Ids
    are stored as little-endian unsigned numbers of 16 bits, or of 32 for
    vocabularies that need them.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("a", pa.binary()), ("b", pa.binary()), ("n_groups", pa.int64()),
                        ("n_group_links", pa.int64()), ("groups_sha256", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(first, second)
        for batch in batches:
            doc_ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for part in slices(np.array([len(t) for t in texts])):
                a, b = [], []
                for text, ids in zip(texts[part], vocab.second.encode(texts[part], num_threads=1)):
                    own, data = token_ids(first, " " + text, specials=False) if text else [], f" {text}".encode()
                    whole = text and all(b"".join(map(side.__getitem__, i)) == data for side, i in zip(vocab.tokens, (own, ids)))
                    a.append(np.array(own if whole else [], vocab.stored))
                    b.append(np.array(ids if whole else [], vocab.stored))
                groups, links, digests = _groups(vocab, a, b)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids[part.start:part.stop], pa.array([x.tobytes() for x in a], pa.binary()), pa.array([x.tobytes() for x in b], pa.binary()),
                     pa.array(groups), pa.array(links), pa.array(digests, pa.string())], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, a binary, b binary, n_groups long, n_group_links long, groups_sha256 string")


def _links(batch: pa.RecordBatch, vocab: Vocabulary) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(texts, tokens of each side per text, text and id pair of each link), for some texts at a time."""
    a, b = ([np.frombuffer(x, vocab.stored) for x in batch.column(side).to_pylist()] for side in "ab")
    for part in slices(4 * np.array([len(x) for x in a])):
        ids = np.concatenate(a[part]).astype(np.int64), np.concatenate(b[part]).astype(np.int64)
        counts = tuple(np.array([len(x) for x in side[part]]) for side in (a, b))
        rows, columns, _ = product(covered(vocab.sizes[0][ids[0]]), covering(vocab.sizes[1][ids[1]]))
        text = np.repeat(np.arange(len(counts[0])), counts[0])
        yield part, *counts, text[rows], ids[0][rows] * PAIR + ids[1][columns]


def _added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with its counts added up."""
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    at = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[at], np.add.reduceat(counts, at) if len(at) else counts


def linked_ids(aligned: DataFrame, first: str, second: str) -> DataFrame:
    """``pair`` of linked ids, the number of ``texts`` that link them, and whether no id has ``more`` with the same first one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(first, second)
        found, waiting = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
        for batch in batches:
            for _, _, _, text, pair in _links(batch, vocab):
                order = np.lexsort((text, pair))
                pair, text = pair[order], text[order]
                once = np.ones(len(pair), bool)
                once[1:] = (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])
                found.append(_added(pair[once], np.ones(once.sum(), np.int64)))
                waiting += len(found[-1][0])
                if waiting > PAIRS_AT_ONCE:
                    found = [_added(*map(np.concatenate, zip(*found)))]
                    waiting = 0
                    if len(found[0][0]) > PAIRS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, found.pop())), ["pair", "texts"])
                        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _added(*map(np.concatenate, zip(*found))))), ["pair", "texts"])

    counts = stored(aligned.select("a", "b").mapInArrow(count, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts")), "linked-ids")
    a = F.shiftright("pair", 32).alias("a")
    most = counts.groupBy(a).agg(F.max("texts").alias("most"))
    return counts.select("*", a).join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def _scored(aligned: DataFrame, table: Broadcast, first: str, second: str, last: bool) -> DataFrame:
    """Adds what the id pairs of ``table`` contribute to each text's ``n_best`` and ``count_sum``; drops the ids at the ``last`` table."""
    fields = [c for c in aligned.columns if not last or c not in "ab"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(first, second)
        pairs, texts, best = table.value
        for batch in batches:
            new = {c: np.zeros(batch.num_rows, np.int64) for c in ("n_a", "n_b", "n_links", "n_best", "count_sum")}
            for part, n_a, n_b, text, pair in _links(batch, vocab):
                at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                known = pairs[at] == pair
                sums = [_starts(x) for x in (known & best[at], np.where(known, texts[at], 0))]
                ends = np.searchsorted(text, np.arange(len(n_a) + 1))
                for name, values in zip(new, (n_a, n_b, np.diff(ends), *[np.diff(s[ends]) for s in sums])):
                    new[name][part] = values
            for name in ("n_best", "count_sum"):
                new[name] += batch.column(name).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(new[c]) if c in new else batch.column(c) for c in fields], fields)

    return aligned.mapInArrow(score, aligned.select(fields).schema)


def alignment(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per text: its tokens, groups and links, and how common its linked ids are among all texts.

    ``n_best`` counts the links whose ids are linked in as many texts as the
    first id ever is with any other; ``count_sum`` adds up those numbers of
    texts over all links.  Rows that repeat a ``doc_id`` are texts of their own.

    There are at most as many id pairs as both vocabularies allow, however many
    texts; they go to the tasks in tables of bounded size, one after another.
    """
    aligned = stored(align(docs, first, second), "aligned-tokens")
    pairs = stored(linked_ids(aligned, first, second), "linked-id-ranks")
    tables = -(-pairs.count() // PAIRS_AT_ONCE)
    scored = aligned.select("*", *[F.lit(0).cast("long").alias(c) for c in ("n_a", "n_b", "n_links", "n_best", "count_sum")])
    for i in range(tables):
        part = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(tables)) == i).orderBy("pair").toArrow()
        table = docs.sparkSession.sparkContext.broadcast(tuple(part.column(c).to_numpy() for c in ("pair", "texts", "best")))
        scored = _scored(scored, table, first, second, last=i == tables - 1)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")


def document_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary, found in ``folder``, line up in every document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return alignment(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
