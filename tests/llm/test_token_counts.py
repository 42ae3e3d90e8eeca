import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedloom.llm.token_counts import PrefixCounter, prefix_counts, token_budget

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", "a", "it's we're they'll 'r", "a  b\n\n c \t\t", "   ", "x\x1cy\x85 z", "éè 日本語 ½²Ⅷ 🙂🙂", "a <|endoftext|> b<|endof",
       "<|endoftext|>", "no" * 300, " " * 200 + "end", "-" * 150, "the  word", "x!!'re y"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(PATH)


def _expected(library, text):
    return [len(library.encode(text[:i + 1], add_special_tokens=False).ids) for i in range(len(text))]


@pytest.mark.parametrize("text", ODD)
def test_every_prefix_equals_encoding_it(library, counter, text):
    assert next(counter.counts([text])).tolist() == _expected(library, text)


def test_random_texts(library, counter):
    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.text(st.sampled_from("ab est'r l 1.\n\t -é日\x1d"), max_size=40))
    def check(text):
        assert next(counter.counts([text])).tolist() == _expected(library, text)

    check()


def test_budget_and_prefix_columns(spark, library):
    texts = [*ODD, None, ODD[2], ODD[2]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    for row in token_budget(docs, PATH, 5).collect():
        expected = _expected(library, row.text or "")
        assert row.n_tokens == (expected[-1] if expected else 0)
        assert row.fitting_chars == max([i + 1 for i, n in enumerate(expected) if n <= 5], default=0)
    for row in prefix_counts(docs, PATH).collect():
        assert row.prefix_tokens == _expected(library, row.text or "")
    assert token_budget(docs.limit(0), PATH, 5).count() == 0
