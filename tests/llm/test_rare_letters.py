"""Token counts of texts with rare and newly assigned characters equal the tokenizer's own."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from courtlog.llm import pieces, token_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizer_on_random_odd_texts():
    rng = random.Random(11)

    def character() -> str:
        code = rng.choice([rng.randrange(0x250), rng.randrange(0x3000), rng.randrange(0x10000, 0x33000), rng.randrange(0x13460, 0x14400), rng.randrange(0x110000)])
        return chr(code) if not 0xD800 <= code < 0xE000 else "'"

    texts = ["\U000141be're", *("".join(rng.choice([character(), rng.choice(["'s", "'re", "a", "1", " ", "\n"])]) for _ in range(rng.randrange(12))) for _ in range(20_000))]
    coded = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in coded])]).astype(np.int64)
    _, totals, _ = token_counts.PrefixCounter(TOKENIZER).prefix_counts(np.frombuffer(b"".join(coded), np.uint8), offsets)
    expected = [len(e.ids) for e in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]
    assert totals.tolist() == expected


def test_kinds_are_stored_for_every_code_point():
    kinds = pieces.character_kinds()
    assert [int(kinds[ord(c)]) for c in "a1 !\U000141be"] == [pieces.LETTER, pieces.NUMBER, pieces.SPACE, pieces.OTHER, pieces.LETTER]
