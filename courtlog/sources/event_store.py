"""The event table stored by game day, so that a merge rewrites only the days it changes.

The catalog table has one partition per day of the calendar, each with a folder
of its own. A merge lays out the days that the feed names in new folders and
then points the partitions of the changed ones there. Files of other days are never touched, and a stopped
merge leaves every day whole, either as before or merged; running it again
completes it. Folders that are no longer in use stay until someone clears them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlog.functions import valid_event
from courtlog.operators import latest_rows
from courtlog.sources.event_table import KEPT_EVENTS_SQL, MERGE_FEED_INTO_EVENTS_SQL, VALUE_NAMES
from courtlog.sources.schema import EVENT_DDL, EVENT_NAMES

NO_DAY = "none"  # the part of games without a day


def _with_day(events: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``game_day`` to events; ``days`` has one row (game_id, game_day) per game."""
    return events.select(*EVENT_NAMES).join(days, "game_id", "left").select(*EVENT_NAMES, F.coalesce("game_day", F.lit(NO_DAY)).alias("game_day"))


def _calendar(schedule: DataFrame) -> DataFrame:
    return schedule.where("game_id IS NOT NULL").groupBy("game_id").agg(F.min("game_date").cast("string").alias("game_day"))


def _with_slot(events: DataFrame) -> DataFrame:
    """Add ``slot``: several tasks share a day, each with whole games, so that large days have several files."""
    return events.withColumn("slot", F.pmod(F.xxhash64("game_id"), F.lit(4)))


def _write_days(events: DataFrame, root: str) -> str:
    """Write ``events``, which come in order of their day, to a new folder with a sub-folder per day; return its path."""
    folder = f"{root.rstrip('/')}/days-{uuid.uuid4().hex}"
    events.drop("slot").write.partitionBy("game_day").parquet(folder)
    return folder


def _use_days(spark: SparkSession, table: str, folder: str, days: list[str]) -> None:
    """Point the table's partitions of ``days`` to their files in ``folder``."""
    for day in days:
        part = f"PARTITION (game_day = '{day}')"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} LOCATION '{folder}/game_day={day}'")
        spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{folder}/game_day={day}'")
    spark.catalog.refreshTable(table)


def create_event_store(spark: SparkSession, table: str, events: DataFrame, schedule: DataFrame, root: str) -> None:
    """Declare ``table`` and store the valid events, one per (game_id, eventnum), by game day.

    ``schedule`` has game_id and game_date; games without a date there share
    the part ``none``. ``root`` is a folder for the table's files.
    """
    spark.sql(f"CREATE TABLE {table} ({EVENT_DDL}, game_day STRING) USING parquet PARTITIONED BY (game_day) LOCATION '{root.rstrip('/')}/table'")
    placed = _with_slot(_with_day(events.where(valid_event()), _calendar(schedule)))
    # The events are shuffled once, by where they are written; a game's copies and versions meet there.
    kept = latest_rows(placed, ["game_day", "slot", "game_id", "eventnum"], VALUE_NAMES, spread=["game_day", "slot"])
    folder = _write_days(kept, root)
    written = spark.read.schema("game_day string").parquet(folder).select("game_day").distinct().collect()  # a row per day
    _use_days(spark, table, folder, [r["game_day"] for r in written])


def merge_by_day(spark: SparkSession, table: str, log: DataFrame, schedule: DataFrame, root: str) -> DataFrame:
    """Merge the feed's current log into ``table``, replacing only the days with new or changed events.

    Returns per day with events after the merge: ``game_day``, ``games``,
    ``events``, ``new_events`` (their key was not in the table),
    ``changed_events`` (some field differs; NULL and '' do) and ``rewritten``.
    Merging the same log again rewrites nothing. A game stays in the part where
    it was first stored, even if the schedule moves it.

    The log and the stored events of the days it names are shuffled once, to be
    compared, merged and laid out in a new folder together. The table then
    takes over those days that came out different.
    """
    stored = spark.table(table)
    base = f"{root.rstrip('/')}/feed-{uuid.uuid4().hex}"
    log.select(*EVENT_NAMES).write.parquet(f"{base}/log")
    first = stored.groupBy("game_id").agg(F.min("game_day").alias("stored_day"))
    # Written, so that Spark knows how small it is and need not shuffle the log to join it.
    _calendar(schedule).join(first, "game_id", "full").select("game_id", F.coalesce("stored_day", "game_day").alias("game_day")).write.parquet(f"{base}/games")
    feed = _with_day(spark.read.schema(EVENT_DDL).parquet(f"{base}/log"), spark.read.schema("game_id string, game_day string").parquet(f"{base}/games"))
    named = [r["game_day"] for r in feed.select("game_day").distinct().collect()]  # a row per day

    both = feed.withColumn("from_feed", F.lit(True)).unionByName(stored.where(F.col("game_day").isin(named)).withColumn("from_feed", F.lit(False)))
    versions = Window.partitionBy("game_day", "slot", "game_id", "eventnum").orderBy(F.desc("from_feed"))
    row = F.struct(*EVENT_NAMES)
    ranked = _with_slot(both).repartition("game_day", "slot").select(
        "*", F.row_number().over(versions).alias("version"), F.lead(row).over(versions).alias("old"))
    change = F.when(F.col("from_feed") & F.col("old").isNull(), "new").when(F.col("from_feed") & (row != F.col("old")), "changed")
    merged = ranked.where((F.col("version") == 1) & (F.col("from_feed") | valid_event()))
    folder = _write_days(merged.select(*EVENT_NAMES, change.alias("change"), "game_day", "slot"), root)

    changes = spark.read.schema("change string, game_day string").parquet(folder).groupBy("game_day").agg(
        F.count_if(F.col("change") == "new").alias("new_events"), F.count_if(F.col("change") == "changed").alias("changed_events"))
    counted = changes.where("new_events + changed_events > 0").collect()  # a row per day
    _use_days(spark, table, folder, [r["game_day"] for r in counted])
    found = spark.createDataFrame([(r["game_day"], r["new_events"], r["changed_events"]) for r in counted], "game_day string, new_events long, changed_events long")
    totals = spark.table(table).groupBy("game_day", "game_id").agg(F.count(F.lit(1)).alias("n")).groupBy("game_day") \
        .agg(F.count(F.lit(1)).alias("games"), F.sum("n").alias("events"))
    return totals.join(found, "game_day", "left").select(
        "game_day", "games", "events", F.coalesce("new_events", F.lit(0)).cast("long").alias("new_events"),
        F.coalesce("changed_events", F.lit(0)).cast("long").alias("changed_events"), F.col("new_events").isNotNull().alias("rewritten"))


# --- SQL statement of the merge's result, for DuckDB ---------------------------------

_DIFFERS = " OR ".join(f"m.{name} IS DISTINCT FROM b.{name}" for name in EVENT_NAMES)

MERGE_FEED_BY_GAME_DAY_SQL = f"""WITH merged AS ({MERGE_FEED_INTO_EVENTS_SQL}), before AS ({KEPT_EVENTS_SQL}),
compared AS (
  SELECT m.game_id, b.game_id IS NULL AS is_new, b.game_id IS NOT NULL AND ({_DIFFERS}) AS is_changed
  FROM merged m LEFT JOIN before b ON m.game_id = b.game_id AND m.eventnum = b.eventnum
)
SELECT s.game_date, count(DISTINCT c.game_id) AS games, count(*) AS events, sum(is_new::BIGINT)::BIGINT AS new_events,
  sum(is_changed::BIGINT)::BIGINT AS changed_events, bool_or(is_new OR is_changed) AS rewritten
FROM compared c LEFT JOIN game_schedule s ON s.game_id = c.game_id GROUP BY s.game_date"""
