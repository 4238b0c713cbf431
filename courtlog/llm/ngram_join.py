"""Near-duplicate join on word shingles by vertical partitioning.

Every shingle has a hash, and the order of all hashes is cut into fragments.

1. ``_index``: near-duplicates of any set have many of its shingles, so some of
   them are among its smallest hashes. Each task writes these, by fragment.
2. ``_shared``: a fragment counts in how many sets each of its shingles occurs.
3. ``_candidates``: a document can only have a partner if enough of its smallest
   shingles are shared; that removes most documents. Of the others, the rarest
   shared shingles are kept, of which any partner must hold one.
4. Documents that share such a shingle form groups. Their whole sets are made
   anew from their texts, and the pairs of a group are counted in blocks
   (``_links``): partial overlaps per fragment of the order, summed in a matrix.
   A block returns links as a forest, so rows stay in proportion to documents.

Documents with equal shingle sets are one node of that graph.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.components import connected_components
from courtlog.llm.storage import stored
from courtlog.llm.word_hashes import shingle_sets, text_slices, word_hashes

CHUNK_SHINGLES = 1 << 18
CHUNK_DOCS = 60_000
BLOCK = 512
FRAGMENT_COLUMNS = 4096
FILTER_PLACES = 67_108_859  # a prime below 2^26

INDEX = "fragment int, chunk long, marks binary, owners binary, docs binary"
SHARED = "chunk long, marks binary, counts binary, owners binary, docs binary"
SETS = "id long, n_shingles long, node long, prefix array<long>"
DOC = np.dtype([("id", "<i8"), ("n", "<i8"), ("node", "<i8"), ("first", "?"), ("named", "?")])


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap a set of n shingles has with a partner, and the least size of that partner."""
    return -(-n.astype(np.int64) * percent // 100)


def _expected(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles two linked sets must have in common among their smallest ones, if both have n or more."""
    return np.minimum(_needed(n, percent), n // 2 + 1)


def _node(shingles: np.ndarray) -> int:
    """The number that stands for a set of shingles."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _index(size: int, percent: int, fragments: int):
    def chunk(rows: list[tuple], sets: list[np.ndarray]) -> pa.RecordBatch:
        docs = np.array(rows, DOC)
        chosen = np.flatnonzero(docs["first"])
        marks = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        owners = np.repeat(chosen.astype("<u2"), [len(s) for s in sets])
        part = ((marks & np.uint64(0xFFFFFFFF)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        marks, owners, part = (marks[order] >> np.uint64(32)).astype("<u4"), owners[order], part[order]
        filled, starts = np.unique(part, return_index=True)
        ends = [*starts[1:].tolist(), len(part)] if len(part) else []
        found = list(zip(filled.tolist(), starts.tolist(), ends, strict=True)) or [(0, 0, 0)]
        name = int.from_bytes(hashlib.blake2b(docs.tobytes(), digest_size=8).digest(), "little", signed=True)
        return pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in found], pa.int32()),
            pa.array([name] * len(found), pa.int64()),
            pa.array([marks[a:b].tobytes() for _, a, b in found], pa.binary()),
            pa.array([owners[a:b].tobytes() for _, a, b in found], pa.binary()),
            pa.array([docs.tobytes(), *[None] * (len(found) - 1)], pa.binary()),
        ], names=["fragment", "chunk", "marks", "owners", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        sets: list[np.ndarray] = []
        seen: set[int] = set()
        held = 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, content, offsets in text_slices(batch.column(1)):
                new = shingle_sets(*word_hashes(content, offsets), size)
                lengths = np.array([len(s) for s in new])
                sent = lengths - _needed(lengths, percent) + _expected(lengths, percent)
                for own, some, name in zip(new, sent.tolist(), names[first:first + len(new)], strict=True):
                    node = _node(own)
                    chosen = len(own) > 0 and name is not None and node not in seen
                    rows.append((name or 0, len(own), node, chosen, name is not None))
                    if chosen:
                        seen.add(node)
                        sets.append(own[:some].copy())
                        held += len(sets[-1])
                    if held >= CHUNK_SHINGLES or len(rows) >= CHUNK_DOCS:
                        yield chunk(rows, sets)
                        rows, sets, seen, held = [], [], set(), 0
        yield chunk(rows, sets)
    return run


def _shared(table: pa.Table) -> pa.Table:
    """Of one fragment: the shingles held by two sets or more, given back to their chunks."""
    fragment = table.column("fragment")[0].as_py()
    marks = [np.frombuffer(m, "<u4") for m in table.column("marks").to_pylist()]
    _, back, counts = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    counts = counts[back]
    out: dict[str, list] = {"chunk": table.column("chunk").to_pylist(), "marks": [], "counts": [], "owners": [], "docs": table.column("docs").to_pylist()}
    at = 0
    for own, owners in zip(marks, table.column("owners").to_pylist(), strict=True):
        held = counts[at:at + len(own)]
        some = held > 1
        out["marks"].append((own[some].astype("<u8") | np.uint64(fragment << 32)).tobytes())
        out["counts"].append(held[some].astype("<u4").tobytes())
        out["owners"].append(np.frombuffer(owners, "<u2")[some].tobytes())
        at += len(own)
    kept = [i for i in range(len(marks)) if out["marks"][i] or out["docs"][i] is not None]
    kinds = {"chunk": pa.int64()}
    return pa.table({k: pa.array([v[i] for i in kept], kinds.get(k, pa.binary())) for k, v in out.items()})


def _candidates(percent: int):
    def run(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), kind)
        docs, marks, counts, owners = join("docs", DOC), join("marks", "<u8"), join("counts", "<u4"), join("owners", "<u2")
        order = np.lexsort((marks, counts, owners))
        marks, owners = marks[order], owners[order]
        held = np.bincount(owners, minlength=len(docs))
        ends = np.cumsum(held)
        spare = held - _expected(_needed(docs["n"], percent), percent)
        prefix = [None] * len(docs)
        for i in np.flatnonzero((spare >= 0) & docs["first"]).tolist():
            prefix[i] = marks[ends[i] - held[i]:ends[i] - held[i] + spare[i] + 1].astype("<i8")
        return pa.table({
            "id": pa.array(docs["id"], mask=~docs["named"]), "n_shingles": pa.array(docs["n"]),
            "node": pa.array(docs["node"]), "prefix": pa.array(prefix, pa.list_(pa.int64())),
        })
    return run


def _whole_sets(size: int, broadcast):
    """(node, shingles) of the texts whose keys the filter lets pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = broadcast.value
        for batch in batches:
            place = batch.column(0).to_numpy() % FILTER_PLACES
            texts = batch.column(1).filter(pa.array((allowed[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
            for _, content, offsets in text_slices(texts):
                sets = shingle_sets(*word_hashes(content, offsets), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(own) for own in sets], pa.int64()), pa.array([own.tobytes() for own in sets], pa.binary())], names=["node", "shingles"])
    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of two lists of sets, summed over fragments of their common order."""
    total = np.zeros((len(left), len(right)), np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(a, b)
    places = []
    for sets, marks in ((left, a), (right, b)):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, marks), max(len(common) - 1, 0))
        found = common[at] == marks if len(common) else np.zeros(len(marks), bool)
        order = np.argsort(at[found], kind="stable")
        places.append((owner[found][order], at[found][order]))
    for low in range(0, len(common), FRAGMENT_COLUMNS):
        width = min(FRAGMENT_COLUMNS, len(common) - low)
        parts = []
        for sets, (owner, at) in zip((left, right), places, strict=True):
            i, j = np.searchsorted(at, [low, low + width])
            part = np.zeros((len(sets), width), np.float32)
            part[owner[i:j], at[i:j] - low] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches through links of one block."""
    none = np.iinfo(np.int64).max
    rows, columns = left.copy(), right.copy()
    while True:
        new_columns = np.minimum(columns, np.where(linked, rows[:, None], none).min(axis=0))
        new_rows = np.minimum(rows, np.where(linked, new_columns[None, :], none).min(axis=1))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes, groups, copies, sides = (table.column(n).to_numpy() for n in ("node", "group", "copies", "side"))
        shingles = table.column("shingles").to_pylist()
        order = np.lexsort((nodes, groups))
        same = np.zeros(len(order), bool)  # rows that repeat a document
        same[1:] = (nodes[order][1:] == nodes[order][:-1]) & (groups[order][1:] == groups[order][:-1])
        order = order[~same]
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for members in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            sets = {i: np.frombuffer(shingles[i], "<u8") for i in members.tolist()}
            row, column = members[sides[members] < 2], members[sides[members] != 1]
            if not len(row) or not len(column):
                continue
            left, right = [sets[i] for i in row.tolist()], [sets[i] for i in column.tolist()]
            both = overlaps(left, right).astype(np.int64)
            union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :] - both
            linked = (100 * both >= percent * union) & (nodes[row][:, None] != nodes[column][None, :])
            roots = _forest(linked, nodes[row], nodes[column])
            out.append((nodes[row], roots[0], linked @ copies[column]))
            if sides[members[0]]:
                out.append((nodes[column], roots[1], copies[row] @ linked))
        merged = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table({"node": merged[0], "root": merged[1], "links": merged[2].astype(np.int64)})
    return run


def ngram_join(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns per document: ``key`` (long), ``n_shingles``, ``component_id`` (the
    smallest key that links lead to, itself included) and ``n_links`` (documents
    it links to directly). Words are compared without regard to the case of
    A-Z; a text with fewer words than ``size`` is one shingle. NULL texts and
    texts without words have no shingles and no links. Rows with a NULL key are
    linked to nothing and have a NULL ``component_id``; repeated rows are copies
    of each other, and different texts under one key are documents of their
    own. Other columns are ignored.

    The number of fragments is four times ``spark.sql.shuffle.partitions``,
    which should follow the size of the data as for any shuffle.
    """
    spark = docs.sparkSession
    fragments = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    shared = texts.mapInArrow(_index(size, percent, fragments), INDEX).groupBy("fragment").applyInArrow(_shared, SHARED)
    sets = stored(shared.groupBy("chunk").applyInArrow(_candidates(percent), SETS), "shingle-sets")

    # Documents that share a rare shingle, as edges to the smallest of them.
    postings = sets.where("prefix IS NOT NULL").select("node", F.explode("prefix").alias("mark"))
    leaders = postings.groupBy("mark").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last").drop("last")
    groups = connected_components(postings.join(leaders, "mark").select(F.col("leader").alias("a"), F.col("node").alias("b")))
    classes = stored(sets.where("n_shingles > 0 AND id IS NOT NULL").groupBy("node").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .join(groups, "node", "left").where("copies > 1 OR root IS NOT NULL"), "set-classes")
    grouped = classes.where("root IS NOT NULL")

    # Small groups are bundled; a large one is cut into blocks, and every pair of blocks is a unit of work.
    members = grouped.join(grouped.groupBy("root").agg(F.count(F.lit(1)).alias("members")), "root")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    place = F.struct(F.col("root").alias("group"), "copies", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))
    # One bit per hashed key, 8 MB whatever the data: sets of other documents are not made or moved.
    bit = F.pmod(F.col("first"), F.lit(FILTER_PLACES))
    allowed = np.zeros(1 << 23, np.uint8)
    for row in grouped.select(F.shiftright(bit, 15).alias("part"), bit.bitwiseAND(F.lit(32767)).alias("bit")) \
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        allowed[row["part"] * 4096:(row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    whole = texts.where("id IS NOT NULL").mapInArrow(_whole_sets(size, spark.sparkContext.broadcast(allowed)), "node long, shingles binary")
    # A sort-merge join at every size: the plan, and what it moves per document, stay the same as the data grow.
    placed_sets = whole.hint("merge").join(members.select("node", place.alias("place")), "node")
    bundles = max(1, grouped.count() // BLOCK)
    cells = placed_sets.select("node", "place.*", "shingles").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "group", "copies", "shingles",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(bundles)))
        .otherwise(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))).alias("unit"),
        F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"))
    found = stored(cells.groupBy("unit").applyInArrow(_links(percent), "node long, root long, links long"), "links")

    roots = connected_components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    least = roots.join(classes.select("node", "first"), "node").groupBy("root").agg(F.min("first").alias("component"))
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(roots.join(least, "root").select("node", "component"), "node", "left")
    # Stored, so that Spark can split the join on a set that very many documents have.
    placed = stored(classes.join(linked, "node", "left").select(
        "node", F.coalesce("component", "first").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
        .where("links > 0"), "linked-sets")
    named = F.col("id").isNotNull()
    return sets.select("id", "n_shingles", "node").join(placed, "node", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(named, F.coalesce("component", "id")).alias("component_id"),
        F.when(named, F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their near-duplicates: of each linked group the one with the smallest key stays.

    Of rows with the same key and text one stays; if a key has several texts, they go or stay together. Rows with a NULL key all stay.
    """
    named = stored(ngram_join(docs, key, text).groupBy(key).agg(
        F.bool_or(F.col("component_id") == F.col(key)).alias("stays"), F.count(F.lit(1)).alias("n")).where(F.col(key).isNotNull()), "grouped-keys")
    # Repeated keys are few, so only their rows are compared and no other text is moved for it.
    left_out = stored(named.where("NOT stays OR n > 1").select(key), "left-out-keys")
    repeated = stored(named.where("stays AND n > 1").select(key), "repeated-keys")
    once = docs.join(left_out, key, "left_anti").unionByName(docs.join(repeated, key, "left_semi").dropDuplicates([key, text]))
    return once.select(*[F.col(f"`{c}`") for c in docs.columns])
