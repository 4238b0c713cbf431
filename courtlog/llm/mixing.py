"""Mixing text sources to target weights, in exact numbers of blocks per output shard.

Each source's documents are put in a pseudo-random order and cut into blocks
of equal word counts. A source's target gives the exact number of blocks it
supplies; a source asked for more than it holds starts over, up to ``cap``
times its size. The blocks are split among the output shards by a binary tree:
at each node a random draw without replacement (multivariate hypergeometric
over the sources) sends an exact number of blocks to either side. Every shard
so gets its own disjoint blocks, in proportion, and is shuffled by itself.

Only the blocks' table, whose size follows the number of shards and sources,
is ever gathered; documents are ordered inside (source, bucket) groups, so a
source that holds a large part of the input is spread over many tasks. All of
it is built-in Spark functions, and hashes replace random numbers, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlog.llm.columns import word_count

BUCKETS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """Targets from (source, source_size): all words shared by weight, none above ``cap`` times its source.

    Sources in code point order, NULL last, take the weights in turn. The
    excess of a capped source is shared again by weight among the others. That
    ends where every source gets ``level * weight`` or its cap: ordered by
    cap / weight, the capped sources come first, which running sums find.
    Adds ``source_rank`` (from 0), ``weight`` and ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("source_rank", F.row_number().over(by_name) - 1)
    turn = F.pmod(F.col("source_rank"), F.lit(len(weights)))
    weighed = ranked.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)) \
        .withColumn("_most", F.col("source_size") * F.lit(float(cap)))
    by_fill = Window.orderBy(F.col("_most") / F.col("weight"), "source_rank")
    earlier, later = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = weighed.withColumn("_level", level)
    # The first source below its cap sets the level for itself and all later ones.
    reached = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_most"), F.struct(F.col("_most") / F.col("weight"), "source_rank", "_level"))).over(everything)
    return levels.withColumn("_reached", reached.getField("_level")).withColumn(
        "target", F.when(F.col("_reached").isNull(), F.col("_most")).otherwise(F.least(F.col("_most"), F.col("_reached") * F.col("weight")))
    ).drop("_most", "_level", "_reached")


def split_blocks(targets: DataFrame, shards: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """Deal the blocks of all sources to the shards: one row (source_rank, block, shard) per block.

    A block holds 1 / (shards * blocks_per_shard) of all words. The tree's
    nodes are rows with an array of their blocks; each level puts a node's
    blocks in random order and cuts the array in proportion to the shards below.
    """
    words = F.sum("source_size").over(Window.partitionBy())
    counted = targets.withColumn("block_words", F.greatest(F.ceil(words / (shards * blocks_per_shard)), F.lit(1)))
    blocks = counted.where("target > 0").select(
        "source_rank", F.explode(F.sequence(F.lit(0), F.floor(F.col("target") / F.col("block_words")).cast("int"))).alias("block"))
    nodes = blocks.agg(F.sort_array(F.collect_list(F.struct("source_rank", "block"))).alias("blocks")) \
        .select(F.lit(0).alias("first"), F.lit(shards).alias("width"), "blocks")
    for _ in range((shards - 1).bit_length()):
        shuffled = F.transform(
            F.sort_array(F.transform("blocks", lambda b: F.struct(
                F.xxhash64(b["source_rank"], b["block"], "first", "width", F.lit(seed)).alias("key"), b.alias("block")))),
            lambda e: e["block"])
        halves = nodes.select("first", "width", shuffled.alias("blocks"), F.floor(F.col("width") / 2).cast("int").alias("left"))
        cut = F.round(F.size("blocks") * F.col("left") / F.col("width")).cast("int")
        nodes = halves.select(F.explode(F.filter(F.array(
            F.struct(F.col("first"), F.col("left").alias("width"), F.slice("blocks", F.lit(1), cut).alias("blocks")),
            F.struct((F.col("first") + F.col("left")).alias("first"), (F.col("width") - F.col("left")).alias("width"),
                     F.slice("blocks", cut + 1, F.greatest(F.size("blocks") - cut, F.lit(0))).alias("blocks")),
        ), lambda node: node["width"] > 0)).alias("node")).select("node.*")
    return nodes.select(F.col("first").alias("shard"), F.explode("blocks").alias("b")).select("b.source_rank", "b.block", "shard")


def plan_mix(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    cap: float = 3.0,
    seed: int = 11,
    size: str | None = None,
) -> DataFrame:
    """Each document's place in its source's random order and the number of times the mix takes it.

    Returns ``row`` (the input row), ``size`` (words), ``source_rank``,
    ``source_size``, ``target``, ``words_before`` (words of the source's
    documents ordered before this one) and ``copies``. A document at the edge
    of a target is taken when its middle lies inside. NULL sources form one
    source; NULL texts have size 0. Repeated rows are documents of their own.
    If ``size`` names a column of word counts, those are used and no text is read.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    sized = docs.select(
        row.alias("row"), F.col(f"`{source}`").cast("string").alias("source"), F.col(f"`{key}`").alias("id"),
        (F.col(f"`{size}`").cast("long") if size else word_count(F.col(f"`{text}`"))).alias("size"),
        F.xxhash64(F.col(f"`{key}`"), F.lit(seed)).alias("at"),
    ).withColumn("bucket", F.pmod(F.shiftright("at", 40), F.lit(BUCKETS)).cast("int"))
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, cap)
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("bucket_start", F.coalesce(before, F.lit(0))).alias("p") \
        .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))) \
        .select(F.col("p.source").alias("part_source"), F.col("p.bucket").alias("part"), "bucket_start", "source_rank", "source_size", "target")
    inside = Window.partitionBy("source", "bucket").orderBy("at", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))) \
        .join(starts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("bucket") == F.col("part"))) \
        .withColumn("words_before", F.col("bucket_start") + F.col("inside"))
    middle = F.col("words_before") + F.col("size") / 2
    copies = F.when(F.col("source_size") > 0, F.greatest(F.ceil((F.col("target") - middle) / F.col("source_size")), F.lit(0))).otherwise(F.lit(0))
    return placed.select("row", "id", "at", "size", "source_rank", "source_size", "target", "words_before", copies.cast("long").alias("copies"))


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    cap: float = 3.0,
    shards: int = 16,
    blocks_per_shard: int = 64,
    seed: int = 11,
    size: str | None = None,
) -> DataFrame:
    """The mixed corpus: one row per document taken, repeats included, shuffled within each shard.

    The columns of ``docs``, ``mix_shard`` and ``mix_order`` (a hash that differs
    between copies of a document), which replace input columns of those names. An empty input gives an empty mix. ``size`` is that of ``plan_mix``.
    """
    planned = plan_mix(docs, source, text, key, weights, cap, seed, size)
    targets = planned.groupBy("source_rank").agg(F.max("source_size").alias("source_size"), F.max("target").alias("target"))
    block_words = targets.agg(F.greatest(F.ceil(F.sum("source_size") / (shards * blocks_per_shard)), F.lit(1)).alias("block_words"))
    taken = planned.where("copies > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("turn")).crossJoin(F.broadcast(block_words))
    position = F.col("turn") * F.col("source_size") + F.col("words_before")
    last = F.floor(F.col("target") / F.col("block_words"))
    blocked = taken.withColumn("block", F.least(F.floor(position / F.col("block_words")), last).cast("int"))
    dealt = blocked.join(split_blocks(targets, shards, blocks_per_shard, seed), ["source_rank", "block"])
    names = [c for c in docs.columns if c not in ("mix_shard", "mix_order")]
    return dealt.select(*[F.col("row").getField(c).alias(c) for c in names], F.col("shard").alias("mix_shard"),
                        F.xxhash64("id", "turn", F.lit(seed)).alias("mix_order")) \
        .repartition("mix_shard", F.pmod("mix_order", F.lit(64))).sortWithinPartitions("mix_shard", "mix_order")
