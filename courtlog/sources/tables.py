"""Reading the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reading through Parquet keeps column pruning and filter pushdown: a plan that
needs four of the 27 event columns reads only those four.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtlog.sources.schema import EVENT_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_game_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event table, with the declared schema enforced."""
    return spark.read.schema(EVENT_SCHEMA).parquet(table_path(folder, "game_events"))


def read_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines: source_file, line_no, received_at, line.

    Parsing a line costs far more than reading it, so when the scan yields
    fewer partitions than the cluster has cores (a few large files), the
    lines are first spread evenly over that many partitions. A large input
    already scans into more partitions than cores and is left as it is.
    """
    lines = read_table(spark, folder, "event_lines")
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores)
    return lines


def read_subtotal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Saved first-stage outputs: run_id, stage, part_file, line_no, written_at, line."""
    return read_table(spark, folder, "subtotal_lines")
