"""Exact token counts of every prefix of a text, by dynamic programming.

In byte-pair encoding the tokens of a prefix are the tokens of a shorter
prefix plus one last token, and that last token is the only one that stays
apart from its left neighbour when the two are encoded together.  So the count
of each prefix follows from a shorter one, without encoding any prefix again.
Tokens never cross from a non-space to a space, nor from a word to a full stop,
hence a text is cut there, spaces going with the word behind them; the counts inside each distinct run are
worked out once per worker process and added up.

From the stored counts any question about budgets is a lookup: the tokens of
the whole text, of a cut text, or the longest cut that fits a budget.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from feedloom.llm.tokenizer import SPACE, SPLIT, load
from feedloom.sources.tables import read_table

# A plain word, apart from punctuation that no token joins to it, or anything between spaces.
UNIT = re.compile(rf" [^\W\d_]++(?=[{SPACE}.,!?]|\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LEADING_SPACE = re.compile(f"[{SPACE}]*")
PIECE = regex.compile(SPLIT.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))
CACHED_UNITS = 600_000
CACHED_PAIRS = 1_000_000
CHARS_AT_ONCE = 4_000_000


class PrefixCounter:
    """Counts the tokens of each prefix of a text, special tokens included."""

    def __init__(self, path: str):
        self.encoder, self.ranks, self.special = load(path)
        self.marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.units: dict[str, bytes] = {}
        self._forget_pairs()

    def _forget_pairs(self) -> None:
        """Every beginning of a token; whole tokens map their left neighbours to whether the two stay apart."""
        self.pairs = 0
        self.beginnings: dict[bytes, dict[bytes, bool] | None] = {t[:n]: None for t in self.ranks for n in range(1, len(t))}
        self.beginnings.update((t, {}) for t in self.ranks)

    def _stay_apart(self, left: bytes, token: bytes) -> bool:
        """Whether two neighbouring tokens are what encoding their bytes gives."""
        self.pairs += 1
        expected = [self.ranks[left], self.ranks[token]] if left else [self.ranks[token]]
        self.beginnings[token][left] = known = self.encoder._encode_single_piece(left + token) == expected
        return known

    def _pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Token counts at each character end of pieces that the pattern does not split, as 32-bit integers.

        In sorted order neighbours share their first bytes, whose counts carry over.
        """
        if self.pairs > CACHED_PAIRS:
            self._forget_pairs()
        found, beginnings = {}, self.beginnings
        # Per prefix: its last token, its count, and where the longest beginning of a token that ends it starts.
        before, last, counts, firsts = b"", [b""], [0], [0]
        for data, piece in sorted((p.encode(), p) for p in pieces):
            same, most = 0, min(len(before), len(data))
            while same < most and before[same] == data[same]:
                same += 1
            del last[same + 1:], counts[same + 1:], firsts[same + 1:]
            before, first = data, firsts[same]
            for end in range(same + 1, len(data) + 1):
                while (token := data[first:end]) not in beginnings:
                    first += 1
                firsts.append(first)
                start = first
                while True:
                    lefts = beginnings.get(token)
                    if lefts is not None:
                        apart = lefts.get(last[start])
                        if apart or apart is None and self._stay_apart(last[start], token):
                            break
                    start += 1
                    token = data[start:end]
                last.append(token)
                counts.append(counts[start] + 1)
            own = counts[1:]
            if len(data) > len(piece):  # a character ends where no continuation byte follows
                own = [n for n, following in zip(own, data[1:] + b" ") if not 128 <= following < 192]
            if len(piece) == 3 and piece[0] == "'" and piece[1:].isalpha():
                own[1] = 2  # a cut contraction is an apostrophe and a letter
            found[piece] = array("I", own).tobytes()
        return found

    def _learn(self, units: set[str]) -> dict[str, bytes]:
        """Counts inside runs of spaces with the word behind them, as 32-bit integers."""
        words = {unit for unit in units if unit[0] == " " and unit[1:].isalpha()}
        split = {}
        for unit in units - words:
            spaces = LEADING_SPACE.match(unit).end()
            # The last space belongs to the word, or stands alone before it.
            behind = PIECE.findall(unit[max(0, spaces - 1):]) if spaces < len(unit) else []
            split[unit] = (spaces, behind)
        pieces = self._pieces(words | {p for _, behind in split.values() for p in behind}
                              | {unit[:spaces] for unit, (spaces, _) in split.items() if spaces})
        learnt = {word: pieces[word] for word in words}
        for unit, (spaces, behind) in split.items():
            counts = array("I", pieces[unit[:spaces]] if spaces else b"")
            done = counts[spaces - 2] if spaces > 1 and behind else 0
            inner = array("I")
            for piece in behind:
                inner.extend([done + n for n in array("I", pieces[piece])])
                done = inner[-1]
            learnt[unit] = (counts + inner[spaces > 0:]).tobytes()
        return learnt

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        """Prefix counts of texts without special tokens."""
        cut = [UNIT.findall(t) for t in texts]
        if len(self.units) > CACHED_UNITS:
            self.units.clear()
        known = self.units
        known.update(self._learn(set().union(*cut).difference(known)))
        out = []
        for units in cut:
            found = [known[u] for u in units]
            flat = np.frombuffer(b"".join(found), np.uint32).astype(np.int64)
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            totals = flat[np.cumsum(sizes) - 1]
            out.append(flat + np.repeat(np.cumsum(totals) - totals, sizes))
        return out

    def _marked(self, text: str) -> np.ndarray:
        out, done, start = [], 0, 0
        for mark in self.marks.finditer(text):
            # Until its last character arrives, a special string is ordinary text.
            part = self._plain([text[start:mark.end() - 1]])[0]
            out.append(part + done)
            size = mark.start() - start
            done += (int(part[size - 1]) if size else 0) + 1
            out.append(np.array([done]))
            start = mark.end()
        return np.concatenate([*out, self._plain([text[start:]])[0] + done])

    def counts(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """For each text an array whose item ``i`` is the number of tokens of ``text[:i + 1]``."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if self.marks.search(text):
                yield from self._plain(waiting)
                waiting, size = [], 0
                yield self._marked(text)
                continue
            waiting.append(text)
            size += len(text)
            if size > CHARS_AT_ONCE:
                yield from self._plain(waiting)
                waiting, size = [], 0
        yield from self._plain(waiting)


@lru_cache(maxsize=4)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``prefix_tokens``: the token count of each character prefix.

    A null or empty text has an empty array.
    """
    @F.pandas_udf(ArrayType(IntegerType()))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(_counter(tokenizer).counts(texts)))

    return docs.withColumn("prefix_tokens", count(F.col(text)))


def token_budget(docs: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """``docs`` plus ``n_tokens`` and ``fitting_chars``, the longest prefix of at most ``limit`` tokens.

    Both are read off the prefix counts.  Null and empty texts have 0 tokens;
    repeated rows each get their own answer.  Existing columns of these names
    are replaced.
    """
    @F.pandas_udf("n_tokens long, fitting_chars long")
    def answer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for counts in _counter(tokenizer).counts(texts):
                over = np.flatnonzero(counts[::-1] <= limit)
                rows.append((int(counts[-1]) if len(counts) else 0, len(counts) - int(over[0]) if len(over) else 0))
            yield pd.DataFrame(rows, columns=["n_tokens", "fitting_chars"])

    found = docs.withColumn("_budget", answer(F.col(text)))
    return found.withColumns({"n_tokens": F.col("_budget.n_tokens"),
                              "fitting_chars": F.col("_budget.fitting_chars")}).drop("_budget")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512,
                          tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds ``limit`` tokens, and where to cut it."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_budget(docs, path, limit).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "fitting_chars",
    )
