"""The corpus pipeline: from raw documents to shuffled, sharded training texts.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and
returns a DataFrame, which ``run`` writes as Parquet and reads again for the
next step, so a lost executor never repeats an earlier stage.

All columns of the input stay, of whatever names. The result has ``shard`` and
``slot`` besides, which replace input columns of those names. NULL and empty
texts are removed by the quality rules; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.llm import decontamination, mixing, ngram_join, quality_rules, rendezvous
from courtlog.llm.columns import word_count
from courtlog.session import checkpoint_dir
from courtlog.sources.tables import read_table

SHARDS = 40
COPY_ORDER = "_copy_order"  # differs between the copies of a document; only between the last two stages


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove bad lines, and the documents that lose too much by it."""
    return quality_rules.keep_clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return ngram_join.keep_one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a passage of the folder's ``benchmark``."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out the documents of each source to reach its target weight, and shuffle."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(rows, size="size").select("document.*", F.col("mix_order").alias(COPY_ORDER))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its shard and its place in it, copies of a document apart from each other."""
    order = COPY_ORDER if COPY_ORDER in docs.columns else "doc_id"
    placed = rendezvous.assign_shards(docs, "doc_id", [1.0] * SHARDS)
    return rendezvous.number_within_shards(placed, "shard", order).drop(COPY_ORDER)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("mix_sources", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's result."""
    base = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{base}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
