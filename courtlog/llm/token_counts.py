"""Exact token counts of every prefix of a text, by dynamic programming.

For byte-pair encoding, the tokens of a prefix are the tokens of a shorter
prefix and one last token; exactly one last token fits, namely the one that
the tokenizer would not merge with its neighbour. So the count at each place
follows from the counts before it. The result answers how many tokens any cut
of a text has, and where to cut for a budget, without encoding again.

The table is worked out once per distinct piece (see ``pieces``) and laid over
all places where the piece occurs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.llm.pieces import cut_pieces, distinct_pieces, load_tokenizer
from courtlog.llm.word_hashes import text_slices

SLICE_BYTES = 1 << 22
MOST_PIECES = 1_000_000  # about 150 MB


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the files of byte-level tokenizers."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PrefixCounter:
    """Counts the tokens of all prefixes of texts with one tokenizer."""

    def __init__(self, path: str) -> None:
        self.tokenizer, self.special = load_tokenizer(path)
        self.specials = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.letters = byte_letters()
        self.model = self.tokenizer.model
        self.vocabulary = {t for t in self.tokenizer.get_vocab(with_added_tokens=False) if self._stands(t)}
        lengths = sorted({len(t) for t in self.vocabulary}, reverse=True)
        self.lengths = [[n for n in lengths if n <= end] for end in range(lengths[0] + 1)]
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, int] = {}
        self.recent: tuple[str, list[int], list[str]] = ("", [0], [""])
        self._clear()

    def _clear(self) -> None:
        self.known.clear()
        self.table = np.zeros(1 << 20, np.int32)
        self.used = 0

    def _stands(self, token: str) -> bool:
        return len(token) == 1 or [t.value for t in self.model.tokenize(token)] == [token]

    def _fits(self, before: str, token: str) -> bool:
        """True if the tokenizer leaves these two tokens as they are side by side."""
        pair = (before, token)
        if pair not in self.fits:
            if len(self.fits) > 2_000_000:
                self.fits.clear()
            self.fits[pair] = [t.value for t in self.model.tokenize(before + token)] == [before, token]
        return self.fits[pair]

    def piece_counts(self, piece: str) -> list[int]:
        """Token counts of the first 1, 2, ... bytes of one piece.

        Goes on from what the piece before it has in common, so a sorted
        vocabulary costs little more than its prefix tree.
        """
        if piece in self.specials:
            return [1] * len(piece.encode())
        text = piece.encode().decode("latin-1").translate(self.letters)
        recent, counts, last = self.recent
        same = 0
        for a, b in zip(text, recent, strict=False):
            if a != b:
                break
            same += 1
        del counts[same + 1:], last[same + 1:]
        for end in range(same + 1, len(text) + 1):
            for length in self.lengths[min(end, len(self.lengths) - 1)]:
                if (token := text[end - length:end]) in self.vocabulary and (length == end or self._fits(last[end - length], token)):
                    counts.append(counts[end - length] + 1)
                    last.append(token)
                    break
        self.recent = text, counts, last
        return counts[1:]

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where each piece's counts begin in the table; adds those of new pieces."""
        if len(self.known) > MOST_PIECES:
            self._clear()
        for piece in sorted(p for p in pieces if p not in self.known):
            counts = self.piece_counts(piece)
            if self.used + len(counts) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros(max(len(self.table), len(counts)), np.int32)])
            self.known[piece] = self.used
            self.table[self.used:self.used + len(counts)] = counts
            self.used += len(counts)
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def prefix_counts(self, content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For texts given as bytes and offsets: the tokens of each text up to and with every byte.

        Also each text's token count, and the bytes that begin a character.
        Counts are those of a text cut there; inside a special token and inside
        a character, where a text can't be cut, they have no meaning.
        """
        cuts = cut_pieces(content, offsets, self.special)
        if len(cuts.starts) < 2:
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64), cuts.char_starts
        numbers, pieces = distinct_pieces(content, cuts.starts)
        lengths = np.diff(cuts.starts)
        places = self._places(pieces)[numbers]
        sums = np.concatenate([[0], np.cumsum(self.table[places + lengths - 1], dtype=np.int64)])
        totals = sums[cuts.firsts[1:]] - sums[cuts.firsts[:-1]]
        before = sums[:-1] - np.repeat(sums[cuts.firsts[:-1]], np.diff(cuts.firsts))
        counts = self.table[np.repeat(places - cuts.starts[:-1], lengths) + np.arange(len(content))]
        counts += np.repeat(before, lengths).astype(np.int32)
        # Cut after white space, a text ends in one piece of all of it; cut inside 're, the apostrophe stands alone.
        for a, b in cuts.loose_ends.tolist():
            if b not in offsets:
                piece = self.piece_counts(content[a:b].tobytes().decode())
                counts[b - 1] = (counts[a - 1] if a and a not in offsets else 0) + piece[-1]
        counts[cuts.contractions + 1] = counts[cuts.contractions] + 1
        return counts, totals, cuts.char_starts


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    """One counter per Python worker, which keeps what it has learnt from task to task."""
    return PrefixCounter(path)


def _counts(path: str, limit: int, keep: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            for first, content, offsets in text_slices(batch.column(1), SLICE_BYTES):
                counts, totals, chars = counter.prefix_counts(content, offsets)
                # The last byte of each character tells the count of a cut after it.
                after = counts[np.append(chars[1:], len(content)) - 1] if len(chars) else counts
                firsts = np.searchsorted(chars, offsets)
                fitting = np.diff(firsts)
                for i in np.flatnonzero(totals > limit).tolist():
                    fits = np.flatnonzero(after[firsts[i]:firsts[i + 1]] <= limit)
                    fitting[i] = fits[-1] + 1 if len(fits) else 0
                columns = [batch.column(0).slice(first, len(totals)), pa.array(np.diff(offsets)), pa.array(totals), pa.array(fitting)]
                if keep:
                    columns.append(pa.array([after[a:b].astype(">i4").tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "n_tokens", "chars_in_limit", "prefix_tokens"][:len(columns)])
    return run


def count_tokens(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text",
                 limit: int = 512, keep_prefixes: bool = False) -> DataFrame:
    """Token counts of every text, and how much of it fits into ``limit`` tokens.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer that every
    machine can read (default: byte_bpe_50k.json in the folder TOKENIZER_DIR).
    Returns ``key`` (long), ``n_bytes``, ``n_tokens`` and ``chars_in_limit``
    (characters of the longest prefix within the limit); with
    ``keep_prefixes`` also ``prefix_tokens``, the count at every character, for
    ``tokens_at``. NULL and empty texts have no tokens. Repeated rows are
    counted alike; other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = "id long, n_bytes long, n_tokens long, chars_in_limit long" + ", prefix_tokens binary" * keep_prefixes
    return docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`")) \
        .mapInArrow(_counts(path, limit, keep_prefixes), schema).withColumnRenamed("id", key)


def tokens_at(prefix_tokens: Column, characters: Column) -> Column:
    """Tokens of a text cut after so many characters, from its stored prefix counts; NULL beyond its end."""
    entry = F.hex(F.substring(prefix_tokens, characters.cast("int") * 4 - 3, F.lit(4)))
    return F.when(characters == 0, F.lit(0)).when((characters > 0) & (F.length(entry) == 8), F.conv(entry, 16, 10)).cast("long")
