"""Hashes of the words of many texts at once, as numpy arrays over Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PRIME = 0x9E3779B97F4A7C15
INVERSE = pow(PRIME, -1, 1 << 64)
PIECE = 1 << 19
WHITE_SPACE = b" \t\n\x0b\f\r"


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of PRIME and of its inverse modulo 2^64, for every place in a piece."""
    out = []
    for base in (PRIME, INVERSE):
        steps = np.full(PIECE, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@lru_cache(maxsize=4)
def _byte_values(lower: bool, gaps: bytes) -> np.ndarray:
    """A random number for each byte; 0 for the ``gaps`` between words; capital A-Z as a-z if ``lower``."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(PRIME))
    values[list(gaps)] = 0
    if lower:
        values[65:91] = values[97:123]
    return values


def text_slices(texts: pa.Array, most_bytes: int = PIECE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``most_bytes`` bytes.

    Yields (first row, bytes, offsets of the rows in them). NULL is empty. A
    longer text comes alone and whole.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, content[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(content: np.ndarray, offsets: np.ndarray, lower: bool = True, gaps: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and where each text's words begin (one more entry at the end).

    Works through the bytes in pieces, so that besides the hashes a long text
    takes no more memory than a short one.
    """
    table = _byte_values(lower, gaps)
    up, down = _powers()
    sums: list[np.ndarray] = []
    firsts = np.zeros(len(offsets), np.int64)
    count = open_bytes = 0  # words so far; length of the one that the last piece ended in
    for begin in range(0, len(content), PIECE):
        values = table[content[begin:begin + PIECE]]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        low, high = np.searchsorted(offsets, [begin, begin + len(values)])
        edges = offsets[low:high] - begin
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        goes_on = bool(open_bytes and inside[0] and not (len(edges) and edges[0] == 0))
        firsts[low:high] = count - goes_on + np.searchsorted(starts, edges)
        if not len(starts):
            open_bytes = 0
            continue
        values *= up[:len(values)]
        found = np.add.reduceat(values, starts) * down[starts]
        last = len(values) - int(starts[-1]) if inside[-1] else 0
        if goes_on:
            sums[-1][-1:] += found[:1] * np.uint64(pow(PRIME, open_bytes, 1 << 64))
            found = found[1:]
            last += open_bytes if last and not len(found) else 0
        open_bytes = last
        count += len(found)
        if len(found):
            sums.append(found)
    firsts[np.searchsorted(offsets, len(content)):] = count
    return mixed(np.concatenate(sums)) if sums else np.zeros(0, np.uint64), firsts


def shingle_sets(words: np.ndarray, firsts: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text; a shorter text is one shingle."""
    factors = mixed(np.arange(11, 11 + size, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs += padded[k:k + len(words)] * factors[k]
    runs = mixed(runs)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            short = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mixed(short + np.uint64(b - a)))
        else:
            sets.append(runs[:0])
    return sets
