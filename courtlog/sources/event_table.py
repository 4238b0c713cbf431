"""The managed 27-column event table: create, append from the feed, merge.

The table is declared in the session catalog over delimited text (CSV), so
loads and queries share one typed schema. It is always an external table
with an explicit location: dropping or replacing its declaration never
deletes data.

* ``create_event_table`` declares it (failing if it exists unless asked to
  replace it).
* ``load_events_append`` appends every accepted event line of some feed
  files, as a text load does, and writes rejected lines with their reason.
* ``merge_feed_into_events`` upserts the current feed log into a table of
  events, one row per (game_id, eventnum); ``replace_table_data`` writes the
  result to a new folder and then points the table at it, so a stopped run
  leaves the old table intact and a rerun produces the same table. Merged
  tables are stored as Parquet, which keeps empty text, outer spaces and line
  breaks as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.functions import valid_event
from courtlog.operators import latest_rows
from courtlog.sources import feed
from courtlog.sources.schema import EVENT_DDL, EVENT_NAMES


# The fields that decide, in this order, which of several rows with one key is kept.
VALUE_NAMES = [name for name in EVENT_NAMES if name not in ("game_id", "eventnum")]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_event_table(
    spark: SparkSession,
    database: str,
    location: str,
    table: str = "game_events",
    replace: bool = False,
) -> DataFrame:
    """Declare the event table ``database.table`` over CSV files at ``location``.

    Raises if the table exists, unless ``replace`` is set (then only the
    declaration is replaced; files at the old location are left alone).
    Returns one row per column: position (0-based), column_name, data_type.
    """
    qualified = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(
        f"CREATE TABLE {qualified} ({EVENT_DDL}) USING csv "
        f"OPTIONS (header 'false', sep ',') LOCATION '{location}'"
    )
    return describe_columns(spark, f"{database}.{table}")


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """position, column_name, data_type of a catalog table, from its schema."""
    fields = spark.table(table).schema.fields
    return spark.createDataFrame(
        [(i, f.name.lower(), f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string",
    )


def appended_counts(parsed: DataFrame) -> DataFrame:
    """Per source file: events appended and lines rejected."""
    return parsed.groupBy("source_file").agg(
        F.sum((F.col("kind") == "event").cast("long")).alias("rows_appended"),
        F.sum(F.col("kind").isin(*feed.REJECT_KINDS).cast("long")).alias("rows_rejected"),
    )


def parsed_load(lines: DataFrame, source_files: list[str] | None = None) -> DataFrame:
    """Parsed unique lines of the chosen files (all files when None)."""
    if source_files is not None:
        lines = lines.where(F.col("source_file").isin(*source_files))
    return feed.unique_lines(feed.parse_lines(lines))


def load_events_append(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    rejects_path: str,
    staging_path: str,
    source_files: list[str] | None = None,
) -> DataFrame:
    """Append the events of some feed files to ``table``; write rejects; report per file.

    Every accepted event line is appended with its own values -- no version
    choice -- so loading the same files twice appends them twice, as a text
    load would. Rejected lines are appended to ``rejects_path`` (Parquet)
    with source_file, line_no, line and reason.

    The lines are parsed once into ``staging_path`` (a new folder in shared
    storage); the append, the rejects and the returned per-file counts all
    read that staged table, so a lost executor never forces a re-parse of
    the whole feed.
    """
    parsed_load(lines, source_files).write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    staged.where(F.col("kind") == "event").select(*EVENT_NAMES).write.insertInto(table)
    (
        staged.where(F.col("kind").isin(*feed.REJECT_KINDS))
        .select("source_file", "line_no", "line", F.col("kind").alias("reason"))
        .write.mode("append")
        .parquet(rejects_path)
    )
    return appended_counts(staged)


def merge_feed_into_events(game_events: DataFrame, log: DataFrame) -> DataFrame:
    """One row per (game_id, eventnum) of the target or the feed, the feed winning.

    Target rows must be valid events; exact copies collapse, and among
    differing rows with one key the greatest eventid is kept (then the
    greatest row, so the choice is deterministic). ``origin`` tells whether
    a row was kept from the table or came from the feed. Applying the merge
    again with the same feed gives the same rows.
    """
    target = game_events.where(valid_event()).select(*EVENT_NAMES, F.lit("table").alias("origin"))
    source = log.select(*EVENT_NAMES, F.lit("feed").alias("origin"))
    # One ranked pick per key over both inputs: the feed first, then the
    # greatest eventid, then the greatest row (fields in column order, NULL
    # lowest). Each input is read once and shuffled once.
    order = [F.col("origin") == "feed", *[F.col(n) for n in VALUE_NAMES]]
    return latest_rows(target.unionByName(source), ["game_id", "eventnum"], order, spread=["game_id"])


def replace_table_data(spark: SparkSession, df: DataFrame, database: str, table: str, versions_root: str) -> str:
    """Write ``df`` as Parquet under ``versions_root``; point ``database.table`` there.

    The table is declared, with the 27 event columns, if it does not exist.
    The old data stays readable until the final catalog switch, so a run
    stopped midway leaves the table as it was; rerunning writes a fresh
    folder. Returns the new location, whose files hold all columns of ``df``.
    """
    location = f"{versions_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    qualified = f"{_quote(database)}.{_quote(table)}"
    if spark.catalog.tableExists(qualified):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.catalog.refreshTable(qualified)
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
        spark.sql(f"CREATE TABLE {qualified} ({EVENT_DDL}) USING parquet LOCATION '{location}'")
    return location


# --- SQL statements of the same results, for DuckDB ---------------------------------

CREATE_EVENT_TABLE_SQL = """SELECT (ordinal_position - 1)::INTEGER AS position, lower(column_name) AS column_name,
  CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'game_events'"""

LOAD_EVENTS_APPEND_SQL = feed.FEED_LOG_CTE + """,
u AS (SELECT * FROM feed_parsed QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1)
SELECT source_file, sum((kind = 'event')::BIGINT)::BIGINT AS rows_appended,
  sum((kind IN ('field_count', 'bad_key'))::BIGINT)::BIGINT AS rows_rejected
FROM u GROUP BY source_file"""

_ALL = ", ".join(EVENT_NAMES)
# Spark orders structs field by field with NULL lowest; the same order, descending.
_OTHERS_DESC = ", ".join(f"{n} DESC NULLS LAST" for n in EVENT_NAMES if n not in ("game_id", "eventnum"))

KEPT_EVENTS_SQL = f"""SELECT {_ALL} FROM (SELECT DISTINCT {_ALL} FROM game_events)
WHERE eventid IS NOT NULL AND eventnum IS NOT NULL AND period IS NOT NULL AND game_id IS NOT NULL AND game_id <> ''
QUALIFY row_number() OVER (PARTITION BY game_id, eventnum ORDER BY {_OTHERS_DESC}) = 1"""

MERGE_FEED_INTO_EVENTS_SQL = feed.FEED_LOG_CTE + f""",
kept AS ({KEPT_EVENTS_SQL})
SELECT {_ALL}, 'table' AS origin FROM kept
WHERE (game_id, eventnum) NOT IN (SELECT (game_id, eventnum) FROM feed_log)
UNION ALL
SELECT {_ALL}, 'feed' AS origin FROM feed_log"""
