import hashlib
import random

import numpy as np

from feedloom.llm import exact_copies as ec

# Two texts with one fingerprint, found by lattice reduction for this test.
COLLISION = ("nmnokkmmnlnmlnlnoooo", "mnmkpommlolnnmnmllll")


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _plain(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(_lower(text), []).append(doc_id)
    return sorted((doc_id, max(groups[_lower(text)]), len(groups[_lower(text)]), hashlib.sha256(_lower(text).encode()).hexdigest())
                  for doc_id, text in rows)


def _found(docs):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in ec.exact_copies(docs).collect())


def test_fingerprints_of_parts_join():
    rng = np.random.default_rng(1)
    for size in (0, 1, 8191, 8192, 8193, 100_000):
        data = rng.integers(0, 256, size, np.uint8)
        value = [sum(int(b) * pow(int(base), i, int(p)) for i, b in enumerate(data[:9000])) % int(p) for base, p in zip(ec.BASES, ec.PRIMES)]
        assert ec.fingerprint(data[:9000]).tolist() == value
        for cut in (0, size // 3, size):
            assert (ec.joined(ec.fingerprint(data[:cut]), cut, ec.fingerprint(data[cut:])) == ec.fingerprint(data)).all()


def test_equals_grouping_by_text(spark):
    rng = random.Random(3)
    base = ["", "a", "A", "É", "é", "straße", "İ", "x" * 20_000, "x" * 20_000 + "Y", "long " * 700_000, "long " * 700_000 + ".", *COLLISION]
    rows = [(i * 7 % 1009, rng.choice(base[:9])) for i in range(300)]
    rows += [(2000 + i, t) for i, t in enumerate([*base, None, "Long " * 700_000])]
    docs = spark.createDataFrame([(i, t, 0, b"") for i, t in rows], "doc_id long, text string, bytes int, data binary").repartition(5)
    assert _found(docs) == _plain(rows)
    rows += [(3000 + i, COLLISION[i % 2].upper()) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert ec.fingerprint(np.frombuffer(COLLISION[0].encode(), np.uint8)).tolist() == ec.fingerprint(np.frombuffer(COLLISION[1].encode(), np.uint8)).tolist()
    assert _found(docs) == _plain(rows)


def test_one_row_of_each_text_is_kept(spark):
    rows = [(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "B"), (2, None), (2, "")]
    found = ec.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.keep_id), r.group_size) for r in found if r.kept) == [("1", 3), ("2", 2), ("None", 2)]
    assert len(found) == len(rows)
    assert ec.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
