"""Corpus reports over a folder of stored tables, one Parquet dataset each.

Each function takes a SparkSession and the folder, applies one operator to the
whole table and returns a row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.llm import (
    decontamination,
    disclosure,
    language_id,
    lexical_search,
    mixing,
    ngram_join,
    quality_rules,
    rendezvous,
    token_counts,
    token_files,
    warc,
    whitening,
)
from courtlog.llm.columns import word_count
from courtlog.llm.storage import new_folder, stored
from courtlog.sources.tables import read_table

SHARDS = 40


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    judged = quality_rules.apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "words_lost")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix gives out, against its source's target."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row_no"))
    docs = stored(docs, "document-sizes")  # the row numbers stay as they are
    planned = mixing.plan_mix(docs, size="size").select("row.*", "source_size", "target")
    dealt = mixing.mix_sources(docs, size="size").groupBy("row_no").agg(F.sum("size").alias("taken"), F.count(F.lit(1)).alias("copies"))
    return planned.join(dealt, "row_no", "left").select(
        "doc_id", "size", "source_size", "target", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("taken", "copies")])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard among 40, its place in the shard, and its shard among 41."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = rendezvous.assign_shards(sized, "doc_id", [1.0] * SHARDS)
    grown = rendezvous.assign_shards(placed, "doc_id", [1.0] * (SHARDS + 1), "grown_shard")
    numbered = rendezvous.number_within_shards(grown, "shard", "doc_id")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, by word shingles."""
    return ngram_join.ngram_join(read_table(spark, folder, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_shingles", "component_id", "n_links")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits into 512 tokens."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), limit=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "chars_in_limit")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row for each such item."""
    return decontamination.benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, make those seekable, and read every record back."""
    whole = warc.write_archives(read_table(spark, folder, "pages"), new_folder(spark, "warc"))
    seekable = warc.normalise_archives(whole, new_folder(spark, "warc-records"))
    return warc.read_archives(seekable, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each one's ids."""
    files, dictionary = token_files.write_token_files(read_table(spark, folder, "documents"), token_files.new_token_folder(spark))
    return token_files.read_token_files(files, dictionary, with_ids=False).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network trained on three quarters of them; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    net = language_id.train_on_sample(docs.where(~held_out))
    return language_id.predict_language(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 main components of every embedding, whitened over all of them."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 64, 1_000_000).alias("vector"))
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by the weight of common terms."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), top=20)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a checksum of the personal data in every document, and the terms that give it away."""
    found = disclosure.private_spans(read_table(spark, folder, "documents"))
    kinds = [kind[0] for kind in disclosure.KINDS]
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *[of_kind(kind) for kind in kinds], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
