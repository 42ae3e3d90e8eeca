import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedloom.llm import token_alignment as ta


@pytest.fixture(scope="module")
def paths():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _plain(paths, texts):
    """The alignment of each text by comparing all its token pairs."""
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tokens = ta.vocabulary(*paths).tokens
    spans, links, holding = [], [], defaultdict(int)
    for text in texts:
        ids = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if any(b"".join(t[i] for i in own) != f" {text}".encode() for t, own in zip(tokens, ids)):
            ids = [], []
        sides = []
        for t, own in zip(tokens, ids):
            ends = np.cumsum([len(t[i]) for i in own]).tolist()
            sides.append([(i, end - len(t[i]), end) for i, end in zip(own, ends)])
        spans.append(sides)
        links.append([(a, b) for a, s, e in sides[0] for b, t, f in sides[1] if s < f and t < e])
        for pair in set(links[-1]):
            holding[pair] += 1
    most = defaultdict(int)
    for (a, _), n in holding.items():
        most[a] = max(most[a], n)
    out = []
    for (a, b), own in zip(spans, links):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        for end in ends:
            groups.append([[i for i, _, e in side if start < e <= end] for side in (a, b)])
            start = end
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        out.append((len(a), len(b), len(ends), len(own), sum(holding[p] == most[p[0]] for p in own), sum(holding[p] for p in own),
                    hashlib.sha256(text.encode()).hexdigest() if a else "", sum(len(x) * len(y) for x, y in groups)))
    return out


TEXTS = ["", None, "one two three", "Straße, İstanbul é 日本語 \U0001f600\U0001f600", "  spaced   out \n\n\ttext ", "<|endoftext|> and </s> <unk> <0x41>",
         "a ▁ b", "one two three", "unbelievably internationalised tokenisation " * 40, "x", " ", "\x00\x01", "the cat the cat the dog"]


def test_equals_comparing_all_tokens(spark, paths, monkeypatch):
    docs = spark.createDataFrame([(i, t, 0, b"") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, a binary").repartition(3)
    expected = dict(enumerate(_plain(paths, TEXTS)))
    assert {r.doc_id: tuple(r)[1:] for r in ta.alignment(docs, *paths).collect()} == expected
    monkeypatch.setattr(ta, "PAIRS_AT_ONCE", 40)  # the id pairs now take several tables
    assert {r.doc_id: tuple(r)[1:] for r in ta.alignment(docs, *paths).collect()} == expected
    assert ta.alignment(docs.limit(0), *paths).count() == 0
    assert ta.alignment(docs.where("text is null"), *paths).first().groups_sha256 == ""


def test_products_equal_dense_ones():
    rng = np.random.default_rng(4)
    for _ in range(20):
        a = rng.integers(1, 6, 30)
        b = np.diff(np.concatenate([[0], np.sort(rng.choice(np.arange(1, a.sum()), 20, False)), [a.sum()]]))
        dense = [np.repeat(np.eye(len(s), dtype=int), s, axis=1) for s in (a, b)]
        rows, columns, values = ta.product(ta.covered(a), ta.covering(b))
        found = np.zeros((len(a), len(b)), int)
        found[rows, columns] = values
        assert (found == dense[0] @ dense[1].T).all() and values.min() > 0
