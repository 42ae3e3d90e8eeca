"""Benchmark decontamination: documents that hold copied or reworded benchmark items.

An item counts as leaked when most of its words occur in order in a passage of
about its length (longest common subsequence), or a good part of them together
with its answer, which is how a paraphrase looks.

Passages are retrieved by rare words.  If seven in ten words of an item have to
occur, at most three in ten can be missing, so one word more than that always
holds a word of the leak, whichever part of the item was dropped or reworded.
The rarest words are taken, because they lead to the fewest passages; an answer
is retrieved by its rarest word.  How rare a word is in the texts decides only
how long the search takes, not what it finds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.shared import drop_ids, stored, words
from feedloom.sources.tables import read_table

BINS = 1 << 16  # words are counted by the low bits of their hash
SHORTEST_REWORDED = 5  # shorter items are searched verbatim
COPIED, PARAPHRASED = 0.7, 0.5  # share of an item's words found in order
ANSWER_WORDS = 5
ITEMS_AT_ONCE = 20_000
WORDS_AT_ONCE = 500_000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, words in a row, words per document), a bounded number of words at a time."""
    for batch in batches:
        ids, lists = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("words")
        flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        ends = np.cumsum(sizes)
        a = 0
        while a < len(ids):
            start = ends[a] - sizes[a]
            b = max(a + 1, int(np.searchsorted(ends, start + WORDS_AT_ONCE, "right")))
            yield ids[a:b], flat[start:ends[b - 1]], sizes[a:b]
            a = b


def word_counts(texts: DataFrame) -> np.ndarray:
    """How many words of ``texts`` fall into each bin."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for _, flat, _ in _slices(batches):
            total += np.bincount(flat & (BINS - 1), minlength=BINS)
        bins = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(total[bins])], ["bin", "n"])

    out = np.zeros(BINS, np.int64)
    for row in texts.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def common_in_order(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``item``."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    everything = (1 << len(item)) - 1
    row = everything
    for w in text:
        hit = row & places.get(w, 0)
        row = (row + hit | row - hit) & everything
    return len(item) - row.bit_count()


def leaked_share(item: list[int], text: list[int]) -> float:
    """The share of the item's words found in order if that shows a leak, else 0.

    The answer is the end of the item.
    """
    present = set(text)
    if sum(map(present.__contains__, item)) / len(item) < PARAPHRASED:
        return 0.0
    share = common_in_order(item, text) / len(item)
    answer = item[-ANSWER_WORDS:]
    answered = any(text[i:i + len(answer)] == answer for i in range(len(text) - len(answer) + 1))
    return share if share >= COPIED or share >= PARAPHRASED and answered else 0.0


def _anchors(item: list[int], counts: np.ndarray) -> set[int]:
    """Places in the item of which every leak keeps at least one."""
    rarest = np.argsort(counts[np.array(item) & (BINS - 1)], kind="stable").tolist()
    if len(item) < SHORTEST_REWORDED:
        return {rarest[0]}
    missing = max(n for n in range(len(item)) if (len(item) - n) / len(item) >= COPIED)
    return {*rarest[:missing + 1], next(i for i in rarest if i >= len(item) - ANSWER_WORDS)}


def _search(items: list[tuple[int, list[int]]], counts: np.ndarray) -> Callable:
    """A task that finds ``items`` in texts."""
    anchors: dict[int, list[tuple[int, int]]] = {}
    for number, (_, item) in enumerate(items):
        for i in _anchors(item, counts):
            anchors.setdefault(item[i], []).append((number, i))
    anchored = np.zeros(BINS, bool)
    anchored[np.fromiter(anchors, np.int64) & (BINS - 1)] = True

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, flat, sizes in _slices(batches):
            found: dict[tuple[int, int], float] = {}
            seen: set[tuple[int, int, int]] = set()
            ends = np.cumsum(sizes)
            places = np.flatnonzero(anchored[flat & (BINS - 1)])
            docs = np.searchsorted(ends, places, "right")
            for place, word, doc, end, size in zip(*(x.tolist() for x in (places, flat[places], docs, ends[docs], sizes[docs]))):
                for number, i in anchors.get(word, ()):
                    item_id, item = items[number]
                    begin = place - i  # of the item, if nothing was inserted or left out
                    if found.get((doc, item_id)) == 1.0 or (doc, number, begin) in seen:
                        continue
                    seen.add((doc, number, begin))
                    if len(item) < SHORTEST_REWORDED:
                        share = float(begin >= end - size and flat[begin:min(end, begin + len(item))].tolist() == item)
                    else:
                        room = len(item) // 4 + min(ANSWER_WORDS, len(item) // 3)  # for inserted words
                        share = leaked_share(item, flat[max(end - size, begin - room):min(end, begin + len(item) + room)].tolist())
                    if share > found.get((doc, item_id), 0):
                        found[doc, item_id] = share
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if ids[d] != ids[d] else int(ids[d]) for d, _ in found], pa.int64()),
                 pa.array([i for _, i in found], pa.int64()), pa.array(list(found.values()), pa.float64())],
                ["doc_id", "item_id", "share"])

    return search


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share``, how much of the item the document holds, for each leak.

    Case, punctuation and spacing do not count.  Items with fewer than 5 words
    are found verbatim, null and empty ones never.  Equal items are each reported.
    Of rows that repeat a ``doc_id`` the largest share counts.  Items are searched
    in blocks of bounded size.
    """
    def hashed(table: DataFrame, key: str) -> DataFrame:
        return table.select(key, F.transform(words(F.col("text")), lambda w: F.hash(w)).alias("words"))

    texts = stored(hashed(docs, "doc_id"), "words")
    counts = word_counts(texts)
    items = hashed(benchmark.where("item_id is not null"), "item_id").where(F.size("words") > 0)
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block)
        leaks = texts.mapInArrow(_search([(r.item_id, r.words) for r in part.collect()], counts),
                                 "doc_id long, item_id long, share double")
        found = leaks if found is None else found.unionByName(leaks)
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item; rows without an id stay."""
    return drop_ids(docs, leaked_items(docs, benchmark))
