"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask over a short run of words; positions where the mask is
0 are ignored, so a hash of the others also matches where those words were
replaced. Hashes of the benchmark's runs are joined with those of the
documents, and the words around each match are compared one by one. Together
the masks match a passage whichever two of its words were replaced; items of 10
to 12 words leave less room for that and have shorter masks of their own; items
of 5 to 9 words are matched word for word, by masks without a gap.

Most document hashes match nothing. A bit array of fixed size, built from the
benchmark by Spark, goes to every task and stops them before the join. A very
large benchmark fills it, which lets more hashes through but loses none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.word_hashes import mixed, text_slices, word_hashes

MASKS = ("1101101011", "1011011101", "1110100111", "1001101111", "1011110011")
SHORT_MASKS = ("1111011", "11001111", "110110011", "11110101", "10101111")
LEAST_WORDS = 10  # for replaced words
EXACT_MASKS = tuple("1" * words for words in range(5, LEAST_WORDS))
ALL_MASKS = MASKS + SHORT_MASKS + EXACT_MASKS
WINDOW = 13
SIDE = WINDOW - min(map(len, MASKS + SHORT_MASKS))
FILTER_BITS = 26

HITS = "seed long, id long, at long, around binary, n_words long"


def _runs(words: np.ndarray, firsts: np.ndarray, masks: Sequence[str]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Per mask: the seed hash at every word, and which words begin a run inside their text."""
    left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(WINDOW, np.uint64)])
    for mask in masks:
        factors = mixed(np.arange(WINDOW, dtype=np.uint64) + np.uint64(int(mask, 2) * WINDOW)) | np.uint64(1)
        total = np.zeros(len(words), np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                total += padded[k:k + len(words)] * factors[k]
        yield mask, mixed(total), left >= len(mask)


def _needs(mask: str, lengths: np.ndarray) -> np.ndarray:
    """Which benchmark items, by their number of words, are looked for with a mask."""
    if mask in EXACT_MASKS:
        return lengths == len(mask)
    return lengths >= WINDOW if mask in MASKS else (lengths >= LEAST_WORDS) & (lengths < WINDOW)


def _seeds(broadcast=None, masks: Sequence[str] = ALL_MASKS, blank: int = 0):
    """Seed hits of a text column: those that the filter lets pass or, without one, all that a benchmark item needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = broadcast.value if broadcast is not None else None
        for batch in batches:
            for first, content, offsets in text_slices(batch.column(1)):
                words, firsts = word_hashes(content, offsets)
                texts = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                lengths = np.diff(firsts)[texts]
                found = []
                for mask, seeds, fits in _runs(words, firsts, masks):
                    if allowed is not None:
                        place = seeds >> np.uint64(64 - FILTER_BITS)
                        fits = fits & ((allowed[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1)
                    else:
                        fits = fits & _needs(mask, lengths)
                    at = np.flatnonzero(fits)
                    found.append((seeds[at], at))
                seeds, at = (np.concatenate(x) for x in zip(*found, strict=True))
                if not len(at):
                    continue
                # The words that any window around the run can hold; those outside the text are blank.
                near = at[:, None] + np.arange(-SIDE, WINDOW)
                own = texts[at]
                inside = (near >= firsts[own][:, None]) & (near < firsts[own + 1][:, None])
                around = np.where(inside, (words[np.clip(near, 0, len(words) - 1)] | np.uint64(2)).astype(np.uint32), np.uint32(blank))
                yield pa.RecordBatch.from_arrays([
                    pa.array(seeds.astype(np.int64)), batch.column(0).take(pa.array(first + own)), pa.array(at - firsts[own]),
                    pa.array([r.tobytes() for r in around], pa.binary()), pa.array(firsts[own + 1] - firsts[own]),
                ], names=["seed", "id", "at", "around", "n_words"])
    return run


def _verified(least_equal: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(n).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for n in ("around", "item_around"))
            sums = np.cumsum(np.pad(a == b, ((0, 0), (1, 0))), axis=1)
            equal = (sums[:, WINDOW:] - sums[:, :-WINDOW]).max(axis=1)
            length = np.minimum(batch.column("item_words").to_numpy(), WINDOW)
            kept = np.flatnonzero(equal >= np.where(length < LEAST_WORDS, length, np.ceil(least_equal * length - 1e-9)))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(kept)), batch.column("item").take(pa.array(kept)),
                batch.column("at").take(pa.array(kept)), pa.array(equal[kept].astype(np.int64)),
            ], names=["id", "item", "at", "equal"])
    return run


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    least_equal: float = 0.8,
) -> DataFrame:
    """Documents that hold a passage of a benchmark item, some words replaced or not.

    A passage counts when, of 13 words in a row (of the whole item, if it is
    shorter), a share of ``least_equal`` or more are equal, place by place and
    without regard to case. Returns one row per document and item:
    ``key``, ``item_key`` (both long), ``first_word`` (where the first match
    begins, from 0) and ``equal_words`` (of the best 13). NULL and empty texts
    match nothing. Items of 5 to 9 words count only word for word, and shorter
    ones not at all: such a phrase says nothing about where it came from.
    Repeated rows give one result.
    Passages with one or two replaced words are always found; a ``least_equal``
    below 0.77 allows more, of which some can be missed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(f"`{item_key}`").cast("long"), F.lower(F.col(f"`{item_text}`"))).mapInArrow(_seeds(blank=1), HITS)
    place = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    rows = items.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit(32767)).alias("bit"), "n_words") \
        .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"), F.min("n_words").alias("shortest")).collect()  # 2^26 bits at most
    allowed = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in rows:
        allowed[row["part"] * 4096:(row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    shortest = min((row["shortest"] for row in rows), default=WINDOW)
    masks = ALL_MASKS if shortest < LEAST_WORDS else MASKS + SHORT_MASKS if shortest < WINDOW else MASKS
    hits = docs.select(F.col(f"`{key}`").cast("long"), F.lower(F.col(f"`{text}`"))).mapInArrow(_seeds(spark.sparkContext.broadcast(allowed), masks), HITS)
    pairs = hits.drop("n_words").join(items.select(
        "seed", F.col("id").alias("item"), F.col("around").alias("item_around"), F.col("n_words").alias("item_words")), "seed")
    found = pairs.mapInArrow(_verified(least_equal), "id long, item long, at long, equal long")
    return found.groupBy(F.col("id").alias(key), F.col("item").alias(item_key)).agg(
        F.min("at").alias("first_word"), F.max("equal").alias("equal_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without a benchmark passage. Rows with a NULL key are kept."""
    found = benchmark_overlaps(docs, benchmark, key, text).select(key).distinct()
    return docs.join(found, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
