import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.pii import detect, labelled_windows, pii_report, train
from feedloom.llm.pii_rules import KINDS, find_pii

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _plain(text):
    ok = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
          "card": lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m)),
          "phone": lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15}
    return [(k, *m.span()) for k in KINDS for m in re.finditer(RULES[k], text) if ok[k](m[0])]


def test_rules_equal_plain_patterns():
    @settings(max_examples=1500, deadline=None, derandomize=True)
    @given(st.text(st.sampled_from("a@@..-+ 1204é("), max_size=40))
    def check(text):
        assert find_pii(text) == _plain(text)

    check()
    card = "4111 1111-1111 1111"  # a well-known test number
    assert find_pii(f"x {card}.") == [("card", 2, 21)]


def _example(rng):
    """A made-up sentence holding one made-up piece of personal data, and its span."""
    def number(n):
        return "".join(rng.choice("0123456789") for _ in range(n))

    def word():
        return "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))

    kind = rng.choice(["email", "ip", "phone"])
    value = {"email": f"{word()}.{word()}@{word()}.example", "phone": f"+{number(2)} {number(3)} {number(7)}",
             "ip": ".".join(str(rng.randint(0, 255)) for _ in range(4))}[kind]
    before = " ".join(word() for _ in range(rng.randint(0, 12))) + f" {rng.randint(0, 99)} "
    return before + value + " " + word(), [(kind, len(before), len(before) + len(value))]


def test_model_tags_held_out_examples():
    rng = random.Random(3)
    parts = [labelled_windows(*_example(rng)) for _ in range(900)]
    model = train(*[np.concatenate(p) for p in zip(*parts[:700])])
    x, y = [np.concatenate(p) for p in zip(*parts[700:])]
    found = model.decode(x)
    assert ((found == y) & (y > 0)).sum() / max((found > 0).sum(), (y > 0).sum()) > 0.9


def test_documents_keep_all_rule_spans(spark):
    rng = random.Random(5)
    texts = [None, "", "no data here", "a@b.co, 10.0.0.1 and +1 555 0100 99" * 3, "é" * 3000 + " x@y.zz", "7" * 5000]
    texts += [_example(rng)[0] for _ in range(300)]
    parts = [labelled_windows(t, find_pii(t)) for t in texts[6:]]
    model = train(*[np.concatenate(p) for p in zip(*parts)])
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pii int")
    for m in (model, None):
        for row in pii_report(detect(docs, m)).collect():
            expected = [f"{k}:{a}:{b}" for k, a, b in _plain(texts[row.doc_id] or "")]
            assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
            assert set(expected) <= set(row.spans.split(",")) | {""}
            assert row.n_email == sum(s.startswith("email") for s in expected)
    assert detect(docs.limit(0), model).count() == 0
