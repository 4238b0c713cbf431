"""Ranked lexical search: the best documents of a corpus for each of many query texts.

1. ``_index`` cuts the corpus into blocks of some thousand documents. A block
   lists, for every term that a query may ask for, its documents and counts.
2. Document frequencies and lengths are summed over all blocks.
3. ``_search`` groups a block's documents by presence mask: one bit for each
   term of the query, set by that term's documents. All documents of a mask
   share a highest possible score. Masks are worked off from the highest one
   down, until the documents found beat whatever the remaining masks can reach.
4. The best of all blocks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlog.llm.storage import stored
from courtlog.llm.word_hashes import text_slices, word_hashes

# Terms are runs of letters and digits; every character beyond ASCII counts as a letter.
GAPS = bytes(b for b in range(128) if not chr(b).isalnum())
FILTER_BITS = 24
BLOCK_POSTINGS = 1 << 18
BLOCK_DOCS = 1 << 16
BUNDLE_TERMS = 1 << 16
FULL_WEIGHT = 1_000_000  # of a term that fills a text

INDEX = "docs binary, n_docs long, n_terms long, terms array<long>, counts array<int>, owners binary, times binary"
DOC = np.dtype([("id", "<i8"), ("named", "?"), ("terms", "<i8")])


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, term hashes, where each row's terms begin) for runs of rows."""
    for first, content, offsets in text_slices(texts):
        yield first, *word_hashes(content, offsets, gaps=GAPS)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, terms, firsts in _terms(batch.column(1)):
            rows = pa.array(first + np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(terms.view(np.int64))], names=["item", "term"])


def _filter_place(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - FILTER_BITS)


def _index(broadcast):
    def block(ids: list, lengths: list[np.ndarray], terms: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        docs = np.zeros(len(ids), DOC)
        docs["id"], docs["named"] = [i or 0 for i in ids], [i is not None for i in ids]
        docs["terms"] = np.concatenate(lengths)
        every, holders = np.concatenate(terms), np.concatenate(owners)
        order = np.argsort(every, kind="stable")  # documents stay in order within a term
        every, holders = every[order], holders[order]
        new = np.ones(len(every), bool)
        new[1:] = (every[1:] != every[:-1]) | (holders[1:] != holders[:-1])
        at = np.flatnonzero(new)
        times = np.diff(np.append(at, len(every)))
        distinct, counts = np.unique(every[at], return_counts=True)
        return pa.RecordBatch.from_arrays([
            pa.array([docs.tobytes()], pa.binary()), pa.array([int((docs["terms"] > 0).sum())]), pa.array([int(docs["terms"].sum())]),
            pa.array([distinct.view(np.int64)], pa.list_(pa.int64())), pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
            pa.array([holders[at].astype("<u2").tobytes()], pa.binary()), pa.array([times.astype("<u4").tobytes()], pa.binary()),
        ], names=["docs", "n_docs", "n_terms", "terms", "counts", "owners", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = broadcast.value
        held: tuple[list, list, list, list] = ([], [], [], [])
        postings = 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, terms, firsts in _terms(batch.column(1)):
                for low in range(0, len(firsts) - 1, BLOCK_DOCS // 2):
                    cuts = firsts[low:low + BLOCK_DOCS // 2 + 1]
                    own = terms[cuts[0]:cuts[-1]]
                    place = own >> np.uint64(64 - FILTER_BITS)
                    wanted = (asked[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    if len(held[0]) + len(cuts) > BLOCK_DOCS or postings >= BLOCK_POSTINGS:
                        yield block(*held)
                        held, postings = ([], [], [], []), 0
                    held[3].append((len(held[0]) + np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)))[wanted])
                    held[0].extend(names[first + low:first + low + len(cuts) - 1])
                    held[1].append(np.diff(cuts))
                    held[2].append(own[wanted])
                    postings += len(held[2][-1])
        if held[0]:
            yield block(*held)
    return run


class _Block:
    """A block's postings with the share of its weight that each term gives to each document."""

    def __init__(self, row: dict, n_docs: int, n_terms: int) -> None:
        docs = np.frombuffer(row["docs"], DOC)
        self.ids, self.named = docs["id"], docs["named"]
        self.terms = np.array(row["terms"], np.int64).view(np.uint64)
        self.ends = np.cumsum(np.array(row["counts"], np.int64))
        self.owners = np.frombuffer(row["owners"], "<u2")
        times = np.frombuffer(row["times"], "<u4").astype(np.int64)
        length = 75 + 25 * docs["terms"] * n_docs // n_terms  # 100 for a document of mean length
        self.shares = 1000 * FULL_WEIGHT * times // (1000 * times + 12 * length[self.owners])
        self.best = np.maximum.reduceat(self.shares, self.ends - np.array(row["counts"])) if len(times) else times

    def postings(self, term: int) -> slice:
        return slice(self.ends[term - 1] if term else 0, self.ends[term])

    def masks(self, found: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct presence masks as rows of booleans, and the number of each document's mask."""
        group = np.zeros(len(self.ids), np.int64)
        rows = np.zeros((1, 0), bool)
        for low in range(0, len(found), 62):
            part = found[low:low + 62]
            bits = np.zeros(len(self.ids), np.int64)
            for bit, term in enumerate(part):
                bits[self.owners[self.postings(term)]] |= 1 << bit
            masks, own = np.unique(bits, return_inverse=True)
            pairs, group = np.unique(group * len(masks) + own, return_inverse=True)
            present = (masks[:, None] >> np.arange(len(part))) & 1 == 1
            rows = np.hstack([rows[pairs // len(masks)], present[pairs % len(masks)]])
        return rows, group

    def scores(self, docs: np.ndarray, found: list[int], weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(docs), np.int64)
        for term, weight in zip(found, weights.tolist(), strict=True):
            own = self.postings(term)
            holders = self.owners[own]
            at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            total += np.where(holders[at] == docs, weight * self.shares[own][at], 0)
        return total

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best documents of the block for a query, and their scores."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = (self.terms[at] == terms) & (weights > 0)
        found, weights = at[known].tolist(), weights[known]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        masks, group = self.masks(found)
        highest = masks @ (weights * self.best[found])
        order = np.argsort(-highest, kind="stable")
        sizes = np.bincount(group, minlength=len(masks))[order]
        members = np.argsort(np.argsort(order, kind="stable")[group], kind="stable")
        ends = np.cumsum(sizes)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        done, step = 0, 4 * top
        while done < len(order) and highest[order[done]] > 0:
            if len(docs) == top and scores[-1] > highest[order[done]]:
                break
            upto = int(np.searchsorted(ends, (ends[done - 1] if done else 0) + step)) + 1  # whole masks only
            new = members[ends[done - 1] if done else 0:ends[min(upto, len(ends)) - 1]]
            docs = np.concatenate([docs, new])
            scores = np.concatenate([scores, self.scores(new, found, weights)])
            best = np.lexsort((self.ids[docs], ~self.named[docs], -scores))[:top]
            docs, scores = docs[best], scores[best]
            done, step = upto, 2 * step
        return docs[scores > 0], scores[scores > 0]


def _search(n_docs: int, n_terms: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = batch.column("queries")
            for at in range(batch.num_rows):
                block = _Block({n: batch.column(n)[at].as_py() for n in ("docs", "terms", "counts", "owners", "times")}, n_docs, n_terms)
                if not len(block.terms):
                    continue
                bundle = queries[at].values
                items, docs, scores = [], [], []
                for row in range(len(bundle)):
                    terms, weights = (bundle.field(n)[row].values.to_numpy() for n in ("terms", "weights"))
                    own, score = block.search(terms.view(np.uint64), weights, top)
                    items.append(np.full(len(own), row))
                    docs.append(own)
                    scores.append(score)
                found = np.concatenate(docs)
                yield pa.RecordBatch.from_arrays([
                    bundle.field("item").take(pa.array(np.concatenate(items))), pa.array(block.ids[found], mask=~block.named[found]),
                    pa.array(np.concatenate(scores)),
                ], names=["item", "doc", "score"])
    return run


def search(
    docs: DataFrame,
    queries: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    top: int = 20,
) -> DataFrame:
    """The ``top`` documents of the corpus for each query text, by the weights of the terms they share.

    A rare term weighs more than a frequent one; a term that fills more of a
    document counts more, up to a limit. Scores are whole numbers. Returns
    ``item_key``, ``rank`` (from 1), ``key`` (long) and ``score`` for documents
    with a score above 0; of equal scores the smaller key comes first, a NULL
    key last. Terms are compared without regard to the case of A-Z. NULL and
    empty texts have no terms: such documents are never found, such queries
    find nothing. Repeated documents are ranked one by one. Equal rows of
    ``queries`` count once, and different texts under one key are one query.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(f"`{item_key}`").alias("item"), F.col(f"`{item_text}`").alias("text")).distinct()
    kind = asked.schema["item"].dataType.simpleString()
    item_terms = stored(asked.mapInArrow(_query_terms, f"item {kind}, term long").groupBy("item", "term")
                        .agg(F.count(F.lit(1)).alias("times")), "query-terms")
    # A bit per hash range tells the tasks which terms are asked for; 2^24 bits at most, whatever the queries.
    place = _filter_place(F.col("term"))
    allowed = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in item_terms.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit(32767)).alias("bit")) \
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        allowed[row["part"] * 4096:(row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    texts = docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`"))
    index = stored(texts.mapInArrow(_index(spark.sparkContext.broadcast(allowed)), INDEX), "term-index")

    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = size["docs"] or 0, size["terms"] or 0
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weighed = item_terms.join(held, "term").groupBy("item").agg(F.collect_list(F.struct("term", (F.col("times") * weight).alias("weight"))).alias("t")) \
        .select("item", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
    bundles = max(1, item_terms.count() // BUNDLE_TERMS)
    bundled = stored(weighed.groupBy(F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle"))
                     .agg(F.collect_list(F.struct("item", "terms", "weights")).alias("queries")), "query-bundles")
    work = index.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)).cast("array<long>"))).join(bundled, "bundle")
    found = work.mapInArrow(_search(n_docs, max(n_terms, 1), top), f"item {kind}, doc long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("item").alias(item_key), "rank", F.col("doc").alias(key), "score")
