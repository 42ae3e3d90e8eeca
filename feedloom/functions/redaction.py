"""Masking of personal data in the received bytes of a line, everything else left as it came."""

from __future__ import annotations

import json
import re
from bisect import bisect_left

from feedloom.functions.masking import CPF_MARK, EMAIL_MARK, EMAIL_PATTERN
from feedloom.functions.text import WHITESPACE

EMAIL = re.compile(EMAIL_PATTERN)
CPF = re.compile(r"(?<!\w)\d{3}\.\d{3}\.\d{3}-\d{2}(?!\w)")
STRING = re.compile(r'"((?:[^"\\]++|\\.)*+)"', re.DOTALL)
# A surrogate pair is one character.
ESCAPE = re.compile(r"\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.")


def matches(text: str) -> list[tuple[int, int, str]]:
    """(start, end, marker) of each e-mail address and of each taxpayer number outside them, in order."""
    emails = [(*m.span(), EMAIL_MARK) for m in EMAIL.finditer(text)]
    rest = EMAIL.sub(lambda m: " " * len(m[0]), text) if emails else text
    return sorted(emails + [(*m.span(), CPF_MARK) for m in CPF.finditer(rest)])


def string_matches(body: str) -> list[tuple[int, int, str]]:
    """The matches in a JSON string's value, as places in its ``body`` with its escapes."""
    if "\\" not in body:
        return matches(body)
    places, extra = [], [0]  # where escapes stand in the value, and how much longer they have made the body
    for m in ESCAPE.finditer(body):
        places.append(m.start() - extra[-1])
        extra.append(extra[-1] + len(m[0]) - 1)
    value = ESCAPE.sub(lambda m: json.loads(f'"{m[0]}"'), body)
    return [(start + extra[bisect_left(places, start)], end + extra[bisect_left(places, end)], mark) for start, end, mark in matches(value)]


def redact_line(raw: bytes, is_json: bool, opens_file: bool) -> tuple[bytes, int, int]:
    """The line with its matches masked, and the numbers of e-mail addresses and taxpayer numbers.

    In JSON, matches are sought in each string's value, elsewhere in the text
    without outer white space and the mark that opens a file.  Invalid bytes
    count as characters that are neither letters nor separators.
    """
    text = raw.decode("utf-8", "surrogateescape")
    if is_json:
        found = [(m.start(1) + start, m.start(1) + end, mark) for m in STRING.finditer(text) for start, end, mark in string_matches(m[1])]
    else:
        body = text.removeprefix("\ufeff") if opens_file else text
        at = len(text) - len(body.lstrip(WHITESPACE))
        found = [(at + start, at + end, mark) for start, end, mark in matches(body.strip(WHITESPACE))]
    parts, last = [], 0
    for start, end, mark in found:
        parts += text[last:start], mark
        last = end
    emails = sum(mark == EMAIL_MARK for *_, mark in found)
    return "".join([*parts, text[last:]]).encode("utf-8", "surrogateescape"), emails, len(found) - emails
