"""Fixed rules for e-mail addresses, IP addresses, card and phone numbers.

Each rule runs in time proportional to the text: it looks only where a match
can start, so long runs of letters or digits cost nothing extra.
"""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double, its digits added."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, end = [], 0
    for m in DOMAIN.finditer(text):
        before = text[end:m.start()]
        size = len(before) - len(before.rstrip(LOCAL_PART))
        if size:
            found.append((m.start() - size, m.end()))
            end = m.end()
    return found


def find_pii(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind as listed, then by start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text)
                  if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found
