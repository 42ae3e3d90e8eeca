"""Text column functions: byte decoding, whitespace stripping and value rendering.

All functions take and return ``Column`` objects built from Spark's built-in
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.strip()`` removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UTF8_BOM = b"\xef\xbb\xbf"


def strip_ws(col: Column) -> Column:
    """Strip the whitespace set above from both ends of a string column."""
    return F.btrim(col, F.lit(WHITESPACE))


def decode_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subpart with U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def is_valid_utf8(binary: Column) -> Column:
    return F.is_valid_utf8(binary.cast("string"))


def count_char(text: Column, char: str) -> Column:
    """Number of occurrences of a single character in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def starts_with_bom(binary: Column) -> Column:
    return F.substring(binary, 1, 3) == F.lit(bytearray(UTF8_BOM))


def csv_field(col: Column) -> Column:
    """RFC 4180 minimal quoting: quote only when the value holds , " CR or LF."""
    return F.when(
        col.rlike('[,"\r\n]'),
        F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(col)


def csv_record(*cols: Column) -> Column:
    """One CSV record (without its line end) from already-textual columns."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
