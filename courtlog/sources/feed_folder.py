"""Loading a folder of feed text files whose headers name their columns.

Exports of different ages order their columns differently or lack some. Each
file's own header says which field is which, so every file loads into the
same 27 event columns.

The files are scanned as splittable text, so one very large file is read by
many tasks. A first pass keeps only the lines that can be headers and takes
the earliest of each file; the second joins them to the file's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.operators import latest_rows
from courtlog.sources.feed import split_fields, typed_fields
from courtlog.sources.schema import EVENT_NAMES

KEY_NAMES = ("eventid", "eventnum", "game_id")


def read_text_lines(spark: SparkSession, path: str, by_source: bool = False) -> DataFrame:
    """source_file, line and the line's place in its file (``split_start``, ``split_row``).

    With ``by_source`` the folder has one sub-folder ``source_file=NAME`` per
    file, as ``partitionBy`` writes it; otherwise the path names the file.
    """
    reader = spark.read.option("lineSep", "\n")
    if by_source:
        files, name = reader.schema("value string, source_file string").text(path), F.col("source_file")
    else:
        files, name = reader.option("recursiveFileLookup", True).text(path), F.col("_metadata.file_path")
    return files.select(
        name.alias("source_file"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("split_row"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """source_file, ``header``: the lower-case fields of its first line that names the key columns, and ``places``.

    ``places`` has the place in a line, from 0, of each event column, or -1 for a missing one.
    """
    lowered = F.lower("line")
    named = lines.where(F.forall(F.array(*map(F.lit, KEY_NAMES)), lambda key: F.contains(lowered, key)))
    candidates = named.withColumn("header", split_fields(lowered)).where(
        F.size(F.array_intersect("header", F.array(*map(F.lit, KEY_NAMES)))) == len(KEY_NAMES)
    )
    first = candidates.groupBy("source_file").agg(F.min_by("header", F.struct("split_start", "split_row")).alias("header"))
    return first.withColumn("places", F.array(*[F.array_position("header", name).cast("int") - 1 for name in EVENT_NAMES]))


def parse_by_header(lines: DataFrame) -> DataFrame:
    """source_file, line, its place in the file, ``kind`` and the 27 typed event columns of every line.

    kind is ``event``, ``blank``, ``header`` (the header or a copy of it) or a
    reason to reject the line: ``no_header`` (its file has none),
    ``field_count`` or ``bad_key``. Columns that a header lacks are NULL,
    unknown ones are ignored; of two columns with one name the first counts.
    """
    split = lines.join(file_headers(lines), "source_file", "left").withColumn("_f", split_fields(F.col("line")))
    # Names are looked up once per file, not per line: typing a field refers to it many times.
    typed = typed_fields({name: F.get("_f", F.get("places", F.lit(i))) for i, name in enumerate(EVENT_NAMES)})
    whole = F.size("_f") == F.size("header")
    keyed = typed["eventid"].isNotNull() & typed["eventnum"].isNotNull() & typed["game_id"].isNotNull()
    kind = (
        F.when(F.trim("line") == "", "blank")
        .when(F.col("header").isNull(), "no_header")
        .when(whole & keyed, "event")
        .when(whole & (split_fields(F.lower("line")) == F.col("header")), "header")
        .when(~whole, "field_count")
        .otherwise("bad_key")
    )
    # The generator keeps a caller's filter on ``kind`` from repeating the parsing below it.
    classified = split.select("*", F.explode(F.array(kind)).alias("kind"))
    return classified.select("source_file", "line", "split_start", "split_row", "kind", *[typed[name].alias(name) for name in EVENT_NAMES])


def parse_feed_folder(spark: SparkSession, path: str, out: str, by_source: bool = False) -> DataFrame:
    """Parse every feed file under ``path`` into the new folder ``out``; return all event lines with their places.

    ``out`` gets one sub-folder per kind: ``kind=event`` and, for each reason,
    the rejected lines with their file.
    """
    parsed = parse_by_header(read_text_lines(spark, path, by_source)).where("kind NOT IN ('blank', 'header')")
    parsed.withColumn("line", F.expr("if(kind = 'event', NULL, line)")).write.partitionBy("kind").parquet(out)
    return spark.read.schema(parsed.schema).parquet(out).where("kind = 'event'")


def load_feed_folder(spark: SparkSession, path: str, out: str, by_source: bool = False) -> DataFrame:
    """Load every feed file under ``path``; return all versions of all events with their file. ``out`` is that of ``parse_feed_folder``."""
    return parse_feed_folder(spark, path, out, by_source).select("source_file", *EVENT_NAMES)


def log_of_files(events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per (game_id, eventnum): its last line in the file that arrived last.

    ``events`` is what ``parse_feed_folder`` returns, ``arrivals`` has a row
    (source_file, arrived_at) per file; of files that arrived at once, the one
    with the greater name counts.
    """
    placed = events.join(arrivals.select("source_file", "arrived_at"), "source_file")
    return latest_rows(placed, ["game_id", "eventnum"], ["arrived_at", "source_file", "split_start", "split_row"], spread=["game_id"]).select(*EVENT_NAMES)


def file_times(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, arrived_at) of the files under ``path``, by their modification times; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(F.col("path").alias("source_file"), F.col("modificationTime").alias("arrived_at"))
