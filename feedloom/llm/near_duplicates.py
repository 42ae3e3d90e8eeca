"""Near-duplicate texts: a Jaccard join on shingles of five words.

1. Texts with the same words form one copy group, which its smallest id
   represents.  Groups of any size cost one row from here on.
2. MinHash values are cut into bands.  Representatives that share a band hang
   together with the smallest of them, not in pairs, and connected components
   of these links are the sets within which duplicates can lie.  Large sets,
   such as pages made from one template, are divided again: duplicates share
   one of their rarest shingles, so texts that share only common ones part.
3. Within a set, pairs are compared a few MinHash values at a time.  A pair is
   dropped once the posterior probability that its similarity reaches the
   threshold is below the tolerance; the rest is verified on the exact shingle
   sets.  Large sets are cut into blocks that are compared two by two, each in
   its own task, and only counts and one link per text leave a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.components import connected_components
from feedloom.llm.shared import join_heavy, stored, word_hashes
from feedloom.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 25, 5  # a pair at the threshold shares no band once in 20,000 times
TOLERANCE = 1e-9
STEP = 25  # MinHash values compared at a time
BLOCK, BLOCK_WORDS = 1024, 2_000_000  # texts, and about how many words in all, that are compared in one task
_RNG = np.random.default_rng(11)
FACTORS = _RNG.integers(1, 2 ** 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
ADDENDS = _RNG.integers(0, 2 ** 63, BANDS * BAND_ROWS, np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio


def shingles(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes of all texts in a row, their number per text) from concatenated words.

    A text of one to four words has one shingle, all its words.
    """
    words = words.view(np.uint64)
    numbers = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    starts = np.cumsum(sizes) - sizes
    at = np.arange(numbers.sum()) + np.repeat(starts - np.cumsum(numbers) + numbers, numbers)
    longest = np.repeat(np.minimum(sizes, SHINGLE), numbers)
    out = np.repeat(np.minimum(sizes, SHINGLE), numbers).astype(np.uint64)
    for k in range(SHINGLE):
        inside = longest > k
        following = words[np.minimum(at + k, max(0, len(words) - 1))]
        out = np.where(inside, (out ^ (out >> np.uint64(29))) * MIX + following, out)
    out ^= out >> np.uint64(32)
    return out * MIX, numbers


def minhashes(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """One row of MinHash values per text; every text has a shingle."""
    starts = np.cumsum(numbers) - numbers
    out = np.empty((len(numbers), len(FACTORS)), np.uint64)
    for k, (factor, addend) in enumerate(zip(FACTORS, ADDENDS)):
        out[:, k] = np.minimum.reduceat(hashes * factor + addend, starts)
    return out


def least_matches(n: int) -> int:
    """The fewest equal values among ``n`` with which a pair stays.

    With a uniform prior, the similarity after m of n matches is beta
    distributed, and the chance that it reaches the threshold equals that of
    at most m successes in n + 1 trials.
    """
    chance, m = (1 - THRESHOLD) ** (n + 1), 0
    total = chance
    while total < TOLERANCE:
        m += 1
        total += math.comb(n + 1, m) * THRESHOLD ** m * (1 - THRESHOLD) ** (n + 1 - m)
    return m


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy group, number of words and bands of each text; the group is null for a text without words."""
    for batch in batches:
        lists = batch.column("words")
        words, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        ends = np.cumsum(sizes)
        copies = [hashlib.blake2b(words[e - n:e].tobytes(), digest_size=16).digest() if n else None for e, n in zip(ends, sizes)]
        bands = np.zeros((len(sizes), BANDS), np.int64)
        if len(words):
            values = minhashes(*(lambda h, n: (h, n[n > 0]))(*shingles(words, sizes))).reshape(-1, BANDS, BAND_ROWS)
            mixed = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(BAND_ROWS):
                mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + values[:, :, k]
            bands[sizes > 0] = mixed.view(np.int64)
        offsets = pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(copies, pa.binary()), pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))],
            ["doc_id", "copy", "size", "bands"])


def _linked(words: list[np.ndarray], ids: np.ndarray, copies: np.ndarray, left: np.ndarray,
            right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of documents linked to each text, smallest id it hangs together with) among pairs of left and right."""
    sizes = np.array([len(w) for w in words])
    hashes, numbers = shingles(np.concatenate(words), sizes)
    values = minhashes(hashes, numbers)
    _, terms = np.unique(hashes, return_inverse=True)
    sets = [np.unique(t) for t in np.split(terms, np.cumsum(numbers)[:-1])]
    sizes = np.array([len(s) for s in sets])
    marked = np.zeros(terms.max() + 1, bool)
    links, group = np.zeros(len(ids), np.int64), ids.copy()
    within = left is right
    for n, a in enumerate(left):
        others = right[n + 1:] if within else right
        others = others[np.minimum(sizes[others], sizes[a]) >= THRESHOLD * np.maximum(sizes[others], sizes[a])]
        matches = np.zeros(len(others), np.int64)
        for k in range(0, values.shape[1], STEP):
            matches += (values[others, k:k + STEP] == values[a, k:k + STEP]).sum(1)
            stay = matches >= least_matches_after[k + STEP]
            others, matches = others[stay], matches[stay]
        if not len(others):
            continue
        marked[sets[a]] = True
        own = sizes[others]
        common = np.add.reduceat(marked[np.concatenate([sets[b] for b in others])].astype(np.int64), np.cumsum(own) - own)
        marked[sets[a]] = False
        others = others[common >= THRESHOLD * (own + sizes[a] - common) - 1e-9]
        others = others[ids[others] != ids[a]]
        if len(others):
            links[a] += copies[others].sum()
            links[others] += copies[a]
            joined = np.unique(group[np.append(others, a)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return links, group


least_matches_after = {n: least_matches(n) for n in range(STEP, len(FACTORS) + 1, STEP)}


def _verify(cell: pd.DataFrame) -> pd.DataFrame:
    """Links within the sets of one cell: ``rep``, ``links`` and a smaller ``root`` to hang on."""
    out = []
    for _, rows in cell.drop_duplicates(["component", "rep", "copy"]).groupby("component", sort=False):
        if len(rows) < 2:
            continue
        ids, block = rows["rep"].to_numpy(), rows["block"].to_numpy()
        i, j = rows["i"].iloc[0], rows["j"].iloc[0]
        left = np.flatnonzero(block == i)
        right = left if i == j else np.flatnonzero(block == j)
        links, group = _linked(list(rows["words"]), ids, rows["copies"].to_numpy(), left, right)
        some = links > 0
        out.append(pd.DataFrame({"rep": ids[some], "links": links[some], "root": group[some]}))
    return pd.concat(out) if out else pd.DataFrame({"rep": [], "links": [], "root": []}, dtype="int64")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text."""
    for batch in batches:
        lists = batch.column("words")
        words, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
        sets = [np.unique(shingles(words[a:b], np.array([b - a]))[0]).view(np.int64) for a, b in zip(offsets - offsets[0], offsets[1:] - offsets[0])]
        yield pa.RecordBatch.from_arrays([batch.column("component"), batch.column("rep"), pa.array(sets, pa.list_(pa.int64()))],
                                         ["component", "rep", "shingles"])


def divide(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Connected components among the texts of each set that can be duplicates: ``node`` and ``component``.

    Of n shingles, a duplicate has at least four in five.  So of the fifth that
    is rarest in the set, and one more, two duplicates have one in common.
    """
    found = sets.withColumnRenamed("node", "rep").join(texts, "rep").select("component", "rep", "words") \
        .mapInArrow(_shingle_sets, "component long, rep long, shingles array<long>")
    found = stored(found, "shingle-sets")
    grams = found.select("component", "rep", F.explode("shingles").alias("shingle"))
    shared = grams.groupBy("component", "shingle").agg(F.count("*").alias("n"), F.min("rep").alias("first")).where("n > 1")
    common = grams.join(shared, ["component", "shingle"]).groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("n", "shingle", "first"))).alias("common"))
    size = F.size("shingles")
    rarest = size - F.ceil(size * THRESHOLD - 1e-9) + 1
    # Shingles that no other text of the set has are the rarest.
    wanted = F.greatest(rarest - (size - F.size("common")), F.lit(0)).cast("int")
    links = found.join(common, "rep").select(F.col("rep").alias("a"), F.explode(F.slice("common", F.lit(1), wanted)).alias("c"))
    return connected_components(links.select("a", F.col("c.first").alias("b")))


def candidate_sets(reps: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the representatives that can have duplicates, all in their own component."""
    members = reps.select("rep", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("rep").alias("first"), F.max("rep").alias("last"), F.count("*").alias("n")).where("first < last")
    links = join_heavy(members, shared.select("band", "first", "n"), "band", BANDS * reps.count())
    sets = connected_components(links.select(F.col("rep").alias("a"), F.col("first").alias("b")))
    large = stored(sets.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK), "large-sets")
    if large.isEmpty():
        return sets
    return sets.join(large, "component", "left_anti").unionByName(divide(join_heavy(sets, large, "component", sets.count()).drop("n"), texts))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id it hangs together with) and ``links``, its duplicates.

    Links are documents whose shingle sets have a Jaccard similarity of at
    least 0.8, copies included.  Case, punctuation and spacing do not count.
    Texts without words, null ones included, are duplicates of nothing.  Rows
    that repeat an id are one document; rows without an id get no class.
    """
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    keyed = stored(texts.mapInArrow(_fingerprints, "doc_id long, copy binary, size long, bands array<long>"), "fingerprints")
    reps = stored(keyed.where("copy is not null and doc_id is not null").groupBy("copy").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands")), "copy-groups")

    sets = candidate_sets(reps, texts.withColumnRenamed("doc_id", "rep"))
    sets = stored(sets.join(reps.select(F.col("rep").alias("node"), "size"), "node"), "candidate-sets")
    needed = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_WORDS)).cast("int").alias("blocks")
    sizes = sets.groupBy("component").agg(needed)
    bundles = max(1, sets.agg(needed).first()[0] or 1)
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (sets.join(sizes, "component").withColumnRenamed("node", "rep").join(reps.select("rep", "copy", "copies"), "rep")
              .select("component", "rep", "copy", "copies", "blocks", block.alias("block"), other.alias("other"))
              .select("component", "rep", "copy", "copies", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                      # Small sets share tasks; a large one has tasks of its own.
                      F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).alias("bundle"),
                      F.when(F.col("blocks") > 1, F.col("component")).alias("large")))
    cells = placed.join(docs.select(F.col("doc_id").alias("rep"), "text"), "rep").withColumn("words", word_hashes(F.col("text"))).drop("text")
    links = stored(cells.groupBy("bundle", "large", "i", "j").applyInPandas(_verify, "rep long, links long, root long"), "links")

    classes = connected_components(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("rep").agg(F.sum("links").alias("links")).join(classes.withColumnRenamed("node", "rep"), "rep")
    groups = reps.select("rep", "copy", "copies", F.col("copies").alias("n")).join(linked, "rep", "left")
    return join_heavy(keyed.select("doc_id", "copy"), groups, "copy", keyed.count(), "left").select(
        "doc_id", F.coalesce("component", "rep", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, that with the smallest id.

    Rows that repeat an id or have none are compared by their texts like all others.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    classes = near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    kept = classes.join(rows.select("row", "doc.doc_id"), "row").groupBy("class_id").agg(first)
    return rows.join(kept, "row", "left_semi").select("doc.*")
