"""Byte-level BPE files as encoders, loaded once per worker process."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Unicode white space, as the split pattern's \s means it.
SPACE = "\t-\r \x85\xa0  -     　"
LONG_SPACE = re.compile(f"[{SPACE}]{{10000,}}")


def _byte_letters() -> dict[str, int]:
    """The printable stand-in for each byte in a vocabulary file, mapped back to the byte.

    Bytes that print as Latin-1 characters stand for themselves; the others
    take the code points from 256 on, in order.
    """
    plain = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


@lru_cache(maxsize=4)
def load(path: str) -> tuple[tiktoken.Encoding, dict[bytes, int], dict[str, int]]:
    """(encoder, ranks by token bytes, ids by special string) of a ``tokenizers`` JSON file.

    The ids equal those of the ``tokenizers`` library on the same file: a
    token's id is also its merge rank in such vocabularies.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    encoder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return encoder, ranks, special


def token_ids(path: str, text: str, specials: bool = True) -> np.ndarray:
    """The ids of a text; special strings in it become their special tokens, or stay plain text without ``specials``.

    The encoder's pattern runs out of stack on about a million spaces in a row,
    so long runs are cut out first, as that pattern cuts them.
    """
    encoder, _, special = load(path)
    special = special if specials else {}
    if not LONG_SPACE.search(text):
        return encoder.encode_to_numpy(text, allowed_special=set(special), disallowed_special=())
    ids: list[int] = []
    for part in re.split(f"({'|'.join(map(re.escape, special)) or '(?!)'})", text):
        if part in special:
            ids.append(special[part])
            continue
        at = 0
        for run in LONG_SPACE.finditer(part):
            end = run.end() - (run.end() < len(part))  # the last space goes with the word behind it
            ids += encoder.encode_ordinary(part[at:run.start()]) + encoder._encode_single_piece(part[run.start():end].encode())
            at = end
        ids += encoder.encode_ordinary(part[at:])
    return np.array(ids, np.uint32)
