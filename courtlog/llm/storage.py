"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from courtlog.session import checkpoint_dir


def new_folder(spark, name: str) -> str:
    """The path of a folder that does not exist yet, under ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to the shared folder and read them back.

    Cuts the lineage: a lost executor re-reads the table and repeats nothing.
    """
    spark = rows.sparkSession
    path = new_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def file_system(uri: str):
    """The pyarrow file system of a path or URI, and the path in it; for files that tasks write themselves."""
    from pyarrow import fs

    for prefix in ("s3a://", "s3n://"):
        uri = uri.replace(prefix, "s3://", 1) if uri.startswith(prefix) else uri
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = uri.replace("file:/", "file:///", 1)
    return fs.FileSystem.from_uri(uri)


def spread(files: DataFrame) -> DataFrame:
    """One row per file, dealt over as many tasks as there are files or cores."""
    tasks = max(1, min(files.count(), 4 * files.sparkSession.sparkContext.defaultParallelism))
    return files.repartition(tasks)
