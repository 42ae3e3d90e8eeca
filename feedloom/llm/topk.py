"""Exact top-k search by inner product, with branch and bound over columns.

Queries and candidates meet in a grid: candidates are dealt into slices and
queries into blocks by hashed id, and each cell searches one slice for one
block.  Both sides are copied only as often as the grid has rows or columns,
and a cell's size does not depend on the size of the tables.

Inside a cell vectors lie dimension by dimension.  Scores grow one block of
dimensions at a time; what the remaining dimensions can still add is at most
the product of the remaining lengths (Cauchy-Schwarz).  Candidates whose best
possible score is below the k-th best certain score of distinct ids are dropped,
and the survivors are compacted before the next block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.sources.tables import read_table

SLICE_ROWS = 16384
BLOCK_ROWS = 1024
BLOCK_DIMS = 16
SCALE = 1024
EXACT = 2.0 ** 53


def quantized(vector: Column) -> Column:
    """Components times 1024, rounded down; null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id and the ids and scores of its k best vectors; ties go to the smaller id.

    ``vectors`` has one row per dimension, and ``ids`` ascend.
    """
    dims = len(vectors)
    cuts = [*range(0, dims, BLOCK_DIMS), dims]

    def rest(m: np.ndarray) -> list[np.ndarray]:
        return [np.sqrt((m[a:].astype(float) ** 2).sum(0)) * (1 + 1e-9) for a in cuts[1:]]

    left, own = rest(vectors), rest(queries.T)
    repeated = bool((ids[1:] == ids[:-1]).any())
    for q, (query, query_id) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(ids != query_id)
        scores = np.zeros(len(alive), vectors.dtype)
        for b, (a, e) in enumerate(zip(cuts, cuts[1:])):
            scores = scores + query[a:e] @ (vectors[a:e, alive] if len(alive) < len(ids) else vectors[a:e])
            if len(alive) > k and e < dims:
                slack = own[b][q] * left[b][alive] + 1
                certain = scores - slack
                if repeated:
                    certain = np.maximum.reduceat(certain, np.unique(ids[alive], return_index=True)[1])
                if len(certain) > k:
                    keep = scores + slack >= np.partition(certain, len(certain) - k)[len(certain) - k]
                    alive, scores = alive[keep], scores[keep]
        best = np.lexsort((ids[alive], -scores))
        # Of a repeated id only the best score counts.
        best = best[np.sort(np.unique(ids[alive[best]], return_index=True)[1])][:k]
        yield query_id, ids[alive[best]], scores[best]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both sides have ``vec_id`` and an integer array ``vector``; rows whose id or
    vector is null take no part, and only vectors of one length are compared.  A
    query never finds its own id.  An id that occurs repeatedly is one item with
    its best score.  Returns ``query_id, rank, vec_id, score``.
    """
    queries = queries.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    candidates = candidates.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    slices = max(1, math.ceil(candidates.count() / SLICE_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))

    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = queries.select("*", part(blocks).alias("block"), copies(slices).alias("slice"), F.size("vector").alias("dims"))
    right = candidates.select("*", part(slices).alias("slice"), copies(blocks).alias("block"), F.size("vector").alias("dims"))

    def cell(qs: pd.DataFrame, cs: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(qs) and len(cs):
            cs = cs.sort_values("vec_id")
            query, vectors = np.stack(qs["vector"].to_numpy()), np.stack(cs["vector"].to_numpy()).T
            # Whole numbers below 2^53 are exact as doubles, which multiply faster.
            largest = float(np.abs(query.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0))
            kind = np.float64 if largest * max(1, len(vectors)) < EXACT else object
            vectors = np.ascontiguousarray(vectors.astype(kind))
            for query_id, ids, scores in search(query.astype(kind), qs["vec_id"].to_numpy(), vectors, cs["vec_id"].to_numpy(), k):
                out += [(query_id, i, int(s)) for i, s in zip(ids, scores)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    key = ["block", "slice", "dims"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(cell, "query_id long, vec_id long, score long")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The nearest neighbours of every hundredth embedding among all of them."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, k)
