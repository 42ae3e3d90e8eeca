"""A plain-Python model of the ingest rules, used as the brute-force oracle in tests.

It processes rows one at a time with the standard library (``json``, ``re``,
``datetime``) and states each rule directly, independently of the Spark code.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

MAX_BYTES = 10 * 1024 * 1024
BOM = b"\xef\xbb\xbf"
TOP_TIERS = {"SERIE A", "SERIE B"}


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def decode(raw: bytes, offset: int) -> tuple[int, str]:
    body = raw[3:] if offset == 0 and raw.startswith(BOM) else raw
    return len(body), body.decode("utf-8", errors="replace").strip()


_MISSING = object()


def parse(text: str):
    """(ok, value) for strict JSON: no NaN/Infinity, nothing after the value."""
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def type_name(text: str, value) -> str:
    if isinstance(value, dict):
        return "dict"
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return "int" if re.fullmatch(r"-?(0|[1-9][0-9]*)", text) else "float"
    return type(value).__name__


def championship(record: dict):
    value = record.get("championship")
    if not isinstance(value, str) or value == "":
        return "CHAMPIONSHIP_INVALID", None
    norm = value.strip().upper().replace("É", "E")
    return ("" if norm in TOP_TIERS else "CHAMPIONSHIP_OUT_OF_SCOPE"), norm


def classify(line_id, file_id, offset, raw):
    size, text = decode(raw, offset)
    out = {"line_id": line_id, "file_id": file_id, "bytes": size, "text": text,
           "json_type": None, "record": None, "reason": None}
    if size >= MAX_BYTES:
        out["status"] = "oversize"
    elif text == "":
        out["status"] = "blank"
    else:
        ok, value = parse(text)
        if not ok:
            out["status"] = "malformed"
        elif not isinstance(value, dict):
            out["status"] = "not_object"
            out["json_type"] = type_name(text, value)
        else:
            reason, _ = championship(value)
            out["record"] = value
            out["reason"] = reason
            out["status"] = "kept" if reason == "" else "filtered"
    return out


def kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


def to_text(value) -> str:
    if value is _MISSING or value is None:
        return ""
    if isinstance(value, bool):
        return "True" if value else "False"
    if isinstance(value, (int, float, str)):
        return str(value)
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def float_text_is_open(value) -> bool:
    """Float renderings outside [1e-4, 1e16) are left open."""
    return isinstance(value, float) and (math.isinf(value) or (value != 0 and not 1e-4 <= abs(value) < 1e16))


_DATE_LAYOUTS = (
    (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", (1, 2, 3)),
    (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", (3, 2, 1)),
    (r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", (1, 2, 3)),
)


def normalize_date(value) -> str:
    if not isinstance(value, str) or not value:
        return ""
    s = value.strip()
    for pattern, (yi, mi, di) in _DATE_LAYOUTS:
        m = re.fullmatch(pattern, s)
        if m:
            y, mo, d = int(m.group(yi)), int(m.group(mi)), int(m.group(di))
            try:
                if y < 1:
                    return ""
                return datetime(y, mo, d).strftime("%Y-%m-%d").rjust(10, "0")
            except ValueError:
                return ""
    return ""


def join_list(value, sep="|") -> str:
    if not isinstance(value, list):
        return ""
    return sep.join(to_text(v) for v in value if v is not None)


CLUB_KEYS = ("club_id", "name", "championship", "foundation_date", "city", "state", "country",
             "stadium", "president", "nickname", "colors")
PLAYER_KEYS = ("player_id", "name", "age", "goals", "debut_date", "position", "shirt_number")


def club_row(record: dict) -> dict:
    row = {}
    for k in CLUB_KEYS:
        v = record.get(k, _MISSING)
        if k == "foundation_date":
            row[k] = normalize_date(v if v is not _MISSING else None)
        elif k == "colors":
            row[k] = join_list(v if v is not _MISSING else None)
        else:
            row[k] = to_text(v)
    return row


def player_rows(record: dict):
    players = record.get("players")
    if not isinstance(players, list):
        return
    for pos, p in enumerate(players):
        if isinstance(p, dict):
            row = {"child_position": pos, "club_id": to_text(record.get("club_id", _MISSING))}
            for k in PLAYER_KEYS:
                v = p.get(k, _MISSING)
                row[k] = normalize_date(v if v is not _MISSING else None) if k == "debut_date" else to_text(v)
            yield row


_SEPARATORS = set(" \"'{}[],\\\n\r")


def mask_email(text: str) -> tuple[str, int]:
    out, token, count = [], [], 0

    def flush():
        nonlocal count
        t = "".join(token)
        at = t.find("@")
        if at >= 0 and "." in t[at:]:
            out.append("[EMAIL_OCULTO]")
            count += 1
        else:
            out.append(t)
        token.clear()

    for ch in text:
        if ch in _SEPARATORS:
            flush()
            out.append(ch)
        else:
            token.append(ch)
    flush()
    return "".join(out), count


_CPF = re.compile(r"\b\d{3}\.\d{3}\.\d{3}-\d{2}\b")


def mask_cpf(text: str) -> tuple[str, int]:
    return _CPF.subn("[CPF_OCULTO]", text)


def number(rows):
    """line_no per line_id: position by byte offset within each file."""
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_id"], []).append((r["byte_offset"], r["line_id"]))
    numbers = {}
    for items in by_file.values():
        for i, (_, lid) in enumerate(sorted(items), start=1):
            numbers[lid] = i
    return numbers


def ingest(rows):
    """Everything the tests compare: classified lines, clubs, players, dead letters, counters."""
    numbers = number(rows)
    classified, clubs, players, letters = [], [], [], []
    for r in rows:
        c = classify(r["line_id"], r["file_id"], r["byte_offset"], r["raw"])
        c["line_no"] = numbers[r["line_id"]]
        classified.append(c)
        if c["status"] == "kept":
            clubs.append({"line_id": c["line_id"], "file_id": c["file_id"], "line_no": c["line_no"],
                          **club_row(c["record"])})
            for p in player_rows(c["record"]):
                players.append({"line_id": c["line_id"], **p})
        if c["status"] in ("malformed", "not_object"):
            reason = "JSON_MALFORMADO" if c["status"] == "malformed" else f"TIPO_INVALIDO:{c['json_type']}"
            masked, _ = mask_email(c["text"])
            masked, _ = mask_cpf(masked)
            letters.append({"line_id": c["line_id"], "file_id": c["file_id"], "line_no": c["line_no"],
                            "reason": reason, "record": f"[LINHA:{c['line_no']}][{reason}] {masked}"})
    statuses = [c["status"] for c in classified]
    stats = {
        "linhas_lidas": len(statuses),
        "linhas_vazias": statuses.count("blank"),
        "linhas_json_invalido": sum(statuses.count(s) for s in ("oversize", "malformed", "not_object")),
        "linhas_dlq": statuses.count("malformed") + statuses.count("not_object"),
        "clubes_filtrados": statuses.count("filtered"),
        "clubes_escritos": statuses.count("kept"),
        "jogadores_escritos": len(players),
        "erros_processamento": 0,
    }
    return classified, clubs, players, letters, stats
