"""Raw feed files on storage, read into the feed-line layout.

A feed delivery is a text file of comma-separated lines. ``read_feed_files``
turns a folder (or glob) of such files into rows of
(source_file, line_no, received_at, line) -- the layout every feed reader in
courtlog takes -- so the same ingest runs on files as they land.

Each file is read as one text value and split into numbered lines, because
a line-by-line text scan carries no line numbers. A delivery file holds a
day of games at most, so one file is a bounded unit of work; many files
spread over all tasks. received_at is the file's modification time plus one
millisecond per line, the convention of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_feed_files(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Lines of every text file under ``path`` with file name, line number and arrival time.

    ``relative_to`` strips a leading folder from file names, so that
    ``feed/2026/01/01/pbp_1.csv`` is kept instead of a full URI. A final
    newline does not make an extra empty line.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.col("value"),
    )
    name = F.col("_path")
    if relative_to:
        prefix = relative_to.rstrip("/") + "/"
        name = F.when(name.contains(prefix), F.substring_index(name, prefix, -1)).otherwise(name)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = files.select(
        name.alias("source_file"),
        F.col("_modified"),
        F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line"),
    )
    return lines.select(
        "source_file",
        (F.col("_pos") + 1).cast("long").alias("line_no"),
        (F.col("_modified") + F.make_dt_interval(secs=(F.col("_pos") + 1) / 1000.0)).cast("timestamp_ntz").alias("received_at"),
        "line",
    )
