"""Token ids of many texts at once, each distinct piece encoded once by the tokenizer."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from courtlog.llm.pieces import cut_pieces, distinct_pieces, load_tokenizer

MOST_PIECES = 1_000_000


class Encoder:
    """Encodes texts with a byte-level tokenizer, without begin, end or other added tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer, self.special = load_tokenizer(path)
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as UTF-8 bytes and offsets, and each text's first id (one more entry at the end)."""
        cuts = cut_pieces(content, offsets, self.special)
        if len(cuts.starts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        numbers, pieces = distinct_pieces(content, cuts.starts)
        if len(self.known) > MOST_PIECES:
            self._clear()
        new = [p for p in pieces if p not in self.known]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(i) for i in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.uint32)])
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[numbers]
        lengths = self.ends[at + 1] - self.ends[at]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.repeat(self.ends[at] - sums[:-1], lengths) + np.arange(sums[-1])], sums[cuts.firsts]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, which keeps the pieces it has seen from task to task."""
    return Encoder(path)
