"""Byte-pair encoding of many texts by their distinct pieces.

A byte-level tokenizer first cuts a text into pieces (words with the space
before them, numbers, punctuation, white space) and encodes each on its own.
Here the cuts of a whole Arrow column are found at once with numpy and each
distinct piece is encoded once by the tokenizer itself, so the results are the
library's while the work follows the vocabulary of a batch, not its length.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

OTHER, LETTER, NUMBER, SPACE, SPECIAL = range(5)
# Unicode's White_Space characters.
WHITE_SPACE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that the pre-tokenizer keeps with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point, from the Unicode categories L* and N* and the white space.

    The tokenizer can know newer letters than Python's table, so it is asked
    for the kinds of characters that Python holds for unassigned.
    """
    kinds = np.full(0x110000, OTHER, np.uint8)
    unassigned = []
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        if category[0] in "LN":
            kinds[code] = LETTER if category[0] == "L" else NUMBER
        elif category == "Cn" and code < 0x40000:  # no characters are planned from there on
            unassigned.append(code)
    kinds[WHITE_SPACE] = SPACE
    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
    # Each piece of these characters is a run of one kind, which joins a letter, a digit or neither.
    for _, (first, end) in cut("".join(map(chr, unassigned))):
        for kind, known in ((LETTER, "a"), (NUMBER, "1")):
            if len(cut(known + chr(unassigned[first]))) == 1:
                kinds[unassigned[first:end]] = kind
    return kinds


@dataclass
class Cuts:
    """The pieces of a run of texts.

    ``starts``: byte where each piece begins, and the end; ``firsts``: each
    text's first piece, and the end; ``loose_ends``: (byte where a run of white
    space begins, byte after it) for runs whose last character is cut off, and
    ``contractions``: first bytes of three-character contractions.
    ``char_starts``: byte where each character begins.
    """

    starts: np.ndarray
    firsts: np.ndarray
    loose_ends: np.ndarray
    contractions: np.ndarray
    char_starts: np.ndarray


def cut_pieces(content: np.ndarray, offsets: np.ndarray, special: re.Pattern[bytes] | None) -> Cuts:
    """Cut texts, given as UTF-8 bytes and offsets, the way byte-level tokenizers do."""
    raw = content.tobytes()
    codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(codes)
    widths = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    place = np.concatenate([[0], np.cumsum(widths)])
    kinds = character_kinds()[codes]
    edge = np.zeros(n + 1, bool)
    edge[np.searchsorted(place, offsets)] = True
    for found in special.finditer(raw) if special else ():
        a, b = np.searchsorted(place, found.span())
        # A match across two texts is none.
        if not edge[a + 1:b].any():
            edge[a] = edge[b] = True
            kinds[a:b] = SPECIAL
    if not n:
        return Cuts(np.zeros(1, np.int64), np.zeros(len(offsets), np.int64), np.zeros((0, 2), np.int64), np.zeros(0, np.int64), place[:-1])
    runs = edge[:-1].copy()
    runs[1:] |= kinds[1:] != kinds[:-1]
    space, blank = kinds == SPACE, codes == 32
    begins = runs.copy()
    # A space goes with what follows it; any other last white space stands alone.
    joined = np.zeros(n, bool)
    joined[1:] = runs[1:] & ~edge[1:-1] & ~space[1:] & space[:-1] & (kinds[1:] != SPECIAL)
    begins[joined & np.concatenate([[False], blank[:-1]])] = False
    lasts = np.flatnonzero(joined) - 1
    begins[lasts] = True
    loose = lasts[~runs[lasts]]
    run_starts = np.flatnonzero(runs)
    loose_from = run_starts[np.searchsorted(run_starts, loose, "right") - 1]
    # Contractions: an apostrophe by itself, no space before it, then one of the endings.
    marks = np.flatnonzero((codes == 39) & begins & np.concatenate([runs[1:], [True]]))
    marks = marks[(marks + 1 < n)]
    marks = marks[(kinds[marks + 1] == LETTER) & ~edge[marks + 1]]
    after = np.full((len(marks), 2), 0, np.uint32)
    after[:, 0] = codes[marks + 1]
    two = marks + 2 < n
    two[two] &= ~edge[marks[two] + 2]
    after[two, 1] = codes[marks[two] + 2]
    longer = []
    for ending in CONTRACTIONS:
        hit = after[:, 0] == ord(ending[0])
        if len(ending) == 2:
            hit &= after[:, 1] == ord(ending[1])
            longer.append(marks[hit])
        at = marks[hit]
        begins[at + 1] = False
        begins[at[at + 1 + len(ending) < n] + 1 + len(ending)] = True
    starts = np.flatnonzero(begins)
    firsts = np.searchsorted(place[starts], offsets)
    return Cuts(np.append(place[starts], place[-1]), firsts, np.stack([place[loose_from], place[loose + 1]], 1) if len(loose) else np.zeros((0, 2), np.int64),
                place[np.concatenate(longer)], place[:-1])


def distinct_pieces(content: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """For each piece its number among the distinct ones, and those."""
    column = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(content)))
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def load_tokenizer(path: str) -> tuple[Tokenizer, re.Pattern[bytes] | None]:
    """A byte-level BPE tokenizer from its JSON file, and a pattern of its added tokens.

    Raises ValueError for tokenizers that cut or change texts in another way.
    """
    tokenizer = Tokenizer.from_file(path)
    parts = json.loads(tokenizer.to_str())
    pre = parts["pre_tokenizer"] or {}
    added = parts["added_tokens"]
    plain = not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
    if parts["normalizer"] or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True) or not plain:
        raise ValueError(f"{path} is no plain byte-level tokenizer")
    names = sorted((t["content"].encode() for t in added), key=len, reverse=True)
    return tokenizer, re.compile(b"|".join(map(re.escape, names))) if names else None
