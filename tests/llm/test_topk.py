import math
import random

from pyspark.sql import functions as F

from feedloom.llm import topk


def _plain(rows, k):
    items = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(
        x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in items:
        scores = sorted((-sum(a * b for a, b in zip(items[q], v)), i) for i, v in items.items()
                        if i != q and len(v) == len(items[q]))
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "SLICE_ROWS", 70)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 50)
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0, 1) for _ in range(40)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 330)]  # ties
    rows += [(400, None), (401, [None] * 40), (402, [math.nan] * 40), (403, [math.inf] * 40), (404, [1.0, 2.0]), (405, [3.0, 4.0]), (406, [])]
    rows += [(500 + i, [1e5 * (i + 1)] * 3) for i in range(3)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>").select(
        "vec_id", topk.quantized(F.col("vector")).alias("vector"), F.lit(1).alias("score"))
    assert sorted(tuple(r) for r in topk.top_k(df, df, 10).collect()) == _plain(rows, 10)
    assert sorted(tuple(r) for r in topk.top_k(df.union(df), df.union(df), 4).collect()) == _plain(rows, 4)
    assert topk.top_k(df.limit(0), df, 10).count() == 0


def test_an_id_repeated_more_than_k_times_takes_one_place(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) for _ in range(64)]) for i in range(100)]
    rows.append((100, [2 * x for x in rows[0][1]]))  # the nearest to the first
    repeated = rows + [rows[100]] * 30 + [(100, [x / 2 for x in rows[0][1]])] * 5
    one, many = (spark.createDataFrame(r, "vec_id long, vector array<double>").select(
        "vec_id", topk.quantized(F.col("vector")).alias("vector")) for r in (rows[:100], repeated))
    expected = [r for r in _plain(rows, 10) if r[0] < 100]
    assert sorted(tuple(r) for r in topk.top_k(one, many, 10).collect()) == expected
