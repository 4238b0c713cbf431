"""Spark session helpers shared by the command line, the jobs and the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every courtlog session wants: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, skew handling splits hot
# partitions, and UTC keeps timestamps comparable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "courtlog",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with courtlog's defaults.

    ``master`` is only set when given, so that ``spark-submit`` decides on a
    cluster. ``shuffle_partitions`` should follow the data size: on a large
    cluster size it so that each shuffle partition holds 100-200 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder where lineage-cutting tables go.

    On a cluster this is ``spark.checkpoint.dir``, set by whoever runs the
    cluster, and must be visible to every executor; without it a cluster
    session raises an error. Only a local session gets a fresh local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="courtlog-ckpt-"))
    return spark.sparkContext.getCheckpointDir()
