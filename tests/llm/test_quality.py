import random

import numpy as np
import pytest

from feedloom.llm.quality import QualityModel, drop_low_quality, features, fit_log_odds, quality, train


def _document(rng, good, toxic):
    """A made-up text: plain sentences, or junk full of symbols and repeats."""
    n = rng.randint(30, 200)
    found = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n)]
    if not good:
        found = [w.upper() + "###" for w in found] if rng.random() < 0.5 else [found[i // 10] for i in range(n)]
    if toxic:
        found[rng.randrange(n)] = rng.choice(["nastyword", "rudeword"])
    return " ".join(found)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(1200):
        good, toxic = rng.random() < 0.8, rng.random() < 0.1
        rows.append((i, _document(rng, good, toxic), rng.choice(["a", "b", None]), None if i % 7 == 0 else "en", 0.0))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, evidence double")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), labels


def test_held_out_accuracy(tables):
    docs, labels, truth = tables
    model = train(docs.where("doc_id < 800"), labels.where("doc_id < 800"))
    assert {"nastyword", "rudeword"} == set(model.toxic_words)
    found = {r.doc_id: r for r in quality(docs.where("doc_id >= 800"), model).collect()}
    assert len(found) == 400
    good, toxic = (np.mean([check(found[i]) for i in found]) for check in (
        lambda r: (r.good >= 0.5) == (truth[r.doc_id][1] == 1), lambda r: r.toxic == (truth[r.doc_id][2] == 1)))
    assert good > 0.97 and toxic == 1


def test_sparse_sites_lean_on_all_documents(spark):
    """The prior of a site follows its documents only as far as it has some."""
    x = np.array([features("plain words here " * 9)] * 50 + [features("### ### ###")] * 50)
    mean, scale, weights = fit_log_odds(x, np.arange(100) < 50)
    model = QualityModel(mean, scale, weights, 0.5, 0.0, {})
    good, bad = "plain words here " * 9, "### ### ###"
    rows = [("good", good)] * 200 + [("bad", bad)] * 200 + [("new", bad)]
    docs = spark.createDataFrame([(i, t, s, "en") for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string, lang string")
    prior = {r.doc_id: r.prior for r in quality(docs, model).collect()}
    assert prior[0] > 0.9 and prior[200] < 0.1 and prior[200] < prior[400] < prior[0]


def test_odd_rows(tables, spark):
    docs, labels, _ = tables
    odd = spark.createDataFrame([(None, None, None, None, 0.0), (5000, "", "new", "xx", 0.0), (5001, "word " * 100_000, "a", "en", 0.0)], docs.schema)
    rows = docs.limit(50).unionByName(odd).unionByName(odd)
    assert quality(rows, train(docs, labels)).count() == 56
    kept = drop_low_quality(rows, labels)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 2
    assert drop_low_quality(docs, labels.limit(0)).count() == docs.count()
    assert drop_low_quality(docs.limit(0), labels).count() == 0
