"""Rendezvous hashing of stable record keys over weighted shards.

Every (key, shard) pair has a pseudo-random score; a record goes to the shard
with its best score. Adding a shard moves only the records for which the new
shard scores best, and a shard's share of the keys follows its weight. The
choice depends on the key and the shards alone, so no row is shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_score(key: Column, shard: int, weight: float) -> Column:
    """The score of one shard for a key: exponentially distributed with rate ``weight``; lowest wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.lit(float(weight))


def best_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (position in ``weights``) of a key. Shards of weight 0 take nothing; a NULL key is a key like any other."""
    scores = [F.struct(shard_score(key, i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    if not scores:
        raise ValueError("at least one shard needs a weight above 0")
    return F.array_min(F.array(*scores)).getField("shard")


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], column: str = "shard") -> DataFrame:
    """Add each row's shard. Rows with equal keys share a shard. An input column called ``column`` is replaced."""
    return rows.withColumn(column, best_shard(F.col(f"`{key}`"), weights))


def number_within_shards(rows: DataFrame, shard: str, key: str, column: str = "slot", buckets: int = 1024) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard can hold any share of the input, so its rows are dealt over
    ``buckets`` by a hash of the row's numeric columns; the buckets' counts
    give each bucket its first number and rows are numbered inside it.
    ``shard`` must not be NULL.
    """
    kinds = ("long", "integer", "double", "date", "boolean")
    short = [F.col(f"`{f.name}`") for f in rows.schema.fields if f.dataType.typeName() in kinds and f.name != column]
    dealt = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != column]).alias("row"),
        F.col(f"`{shard}`").alias("part"),
        F.pmod(F.xxhash64(*short), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(F.col(f"`{key}`"), *short).alias("rank"),
    )
    counts = dealt.groupBy("part", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    firsts = counts.select("part", "bucket", F.coalesce(before, F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("part", "bucket").orderBy("rank"))
    numbered = dealt.withColumn("inside", inside).join(firsts, ["part", "bucket"])
    return numbered.select("row.*", (F.col("first") + F.col("inside") - 1).cast("long").alias(column))
