"""Masking of personal data in quarantined text.

Both patterns are linear-time: the e-mail pattern anchors at token starts with
a lookbehind and uses possessive quantifiers, so a hostile token with many
``@`` and no dot is scanned once.  Patterns go through the Python API, so SQL
string escaping never alters them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL_MARK = "[EMAIL_OCULTO]"
CPF_MARK = "[CPF_OCULTO]"

# Token separators: space, double quote, apostrophe, braces, square brackets,
# comma, backslash, CR and LF.  Tab and colon do not separate tokens.
_SEP = " \"'{}\\[\\],\\\\\\n\\r"

# A whole token holding "@" with a "." somewhere after its first "@".
EMAIL_PATTERN = (
    f"(?<![^{_SEP}])[^{_SEP}@]*+@[^{_SEP}.]*+\\.[^{_SEP}]*+"
)

# ddd.ddd.ddd-dd with no letter, digit or underscore directly before or after.
CPF_PATTERN = (
    r"(?<![\p{L}\p{N}_])\p{Nd}{3}\.\p{Nd}{3}\.\p{Nd}{3}-\p{Nd}{2}(?![\p{L}\p{N}_])"
)


def mask_email(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(EMAIL_PATTERN), F.lit(EMAIL_MARK))


def count_emails(text: Column) -> Column:
    return F.regexp_count(text, F.lit(EMAIL_PATTERN)).cast("int")


def mask_cpf(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(CPF_PATTERN), F.lit(CPF_MARK))


def count_cpfs(text: Column) -> Column:
    return F.regexp_count(text, F.lit(CPF_PATTERN)).cast("int")


def mask_pii(text: Column) -> Column:
    """E-mail masking, then taxpayer-number masking, as applied to dead letters."""
    return mask_cpf(mask_email(text))
