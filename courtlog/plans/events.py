"""Event-table hygiene: what a text-loaded event table needs before analysis.

A table loaded from delimited text carries each load file's header line as a
data row, junk preamble rows, files loaded twice, and rows whose fields slid
across columns because a description held a comma. These plans separate the
real events from that debris, count copies, and flag suspicious rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlog.functions import (
    loose_points,
    present,
    score_parts,
    scoring_event,
    strict_points,
    valid_event,
)
from courtlog.functions.expressions import CLOCK_PATTERN
from courtlog.operators import latest_rows
from courtlog.sources.schema import EVENT_NAMES


def valid_events(game_events: DataFrame) -> DataFrame:
    """Rows that are real events: eventid, eventnum and period present, game_id non-empty."""
    return game_events.where(valid_event())


def distinct_events(game_events: DataFrame) -> DataFrame:
    """Valid events with exact duplicate rows collapsed to one.

    Each game's rows are sorted in one task, where equal ones meet; plans that
    go on game by game need no further shuffle.
    """
    return latest_rows(valid_events(game_events).select(*EVENT_NAMES), EVENT_NAMES, ["eventid"], spread=["game_id"])


def clean_event_table(game_events: DataFrame) -> DataFrame:
    """Valid events, one row per distinct row, with ``copies`` = its occurrences.

    Comparing all 27 columns treats NULLs as equal and keeps empty strings as
    they are. Most rows have no copy, so hash tables of them would hold nearly
    all rows of a task at once. Copies share their game: each game goes to one
    task, which sorts its rows and counts equal neighbours.
    """
    copies = Window.partitionBy(*EVENT_NAMES).orderBy("eventid")
    all_copies = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = valid_events(game_events).repartition("game_id").select(
        *EVENT_NAMES, F.count(F.lit(1)).over(all_copies).alias("copies"), F.row_number().over(copies).alias("_copy"))
    return counted.where("_copy = 1").drop("_copy")


def quarantine_reason() -> F.Column:
    """First matching reason a loaded row is not a usable event, else NULL."""
    game_id = F.col("game_id")
    clock_ok = F.coalesce(F.col("pctimestring").rlike(CLOCK_PATTERN), F.lit(False))
    return (
        F.when(F.coalesce(F.upper(game_id) == "GAME_ID", F.lit(False)), "header")
        .when(F.col("eventid").isNull() & ~present(game_id), "empty")
        .when(
            F.col("period").isNull() | (F.col("period") < 1) | (F.col("period") > 10),
            "bad_period",
        )
        .when(~clock_ok, "bad_clock")
        .when(F.col("player1_id").isNull(), "bad_player")
    )


def shifted_row_quarantine(game_events: DataFrame) -> DataFrame:
    """Flagged rows (header, empty, bad period, bad clock, bad player), once each with copies."""
    distinct_rows = game_events.groupBy(*EVENT_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("game_id", "eventnum", "eventid", "reason", "copies")
    )


def eventid_order_conflicts(game_events: DataFrame) -> DataFrame:
    """Games where ordering by eventid disagrees with ordering by eventnum.

    Within a game, distinct events are ordered by (eventnum, eventid); an
    inversion is an event whose eventid is below that of the event before it.
    Also counts eventnum values carried by more than one distinct row. The
    window holds one game's distinct events, which a game bounds.
    """
    keys = distinct_events(game_events).select("game_id", "eventnum", "eventid")
    w = Window.partitionBy("game_id").orderBy("eventnum", "eventid")
    flagged = keys.withColumn(
        "_inv", F.coalesce(F.col("eventid") < F.lag("eventid").over(w), F.lit(False))
    )
    per_num = flagged.groupBy("game_id", "eventnum").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("_inv").cast("long")).alias("_inv"),
    )
    per_game = per_num.groupBy("game_id").agg(
        F.sum("_inv").alias("inversions"),
        F.sum((F.col("_rows") > 1).cast("long")).alias("repeated_eventnum"),
    )
    return per_game.where(F.col("inversions") > 0)


def id_name_conflicts(game_events: DataFrame) -> DataFrame:
    """Player and team ids seen with two or more names, one row per (kind, id, name).

    ``rows`` counts event rows: one that names a team for two players counts once.
    """
    pairs = []
    for n in (1, 2, 3):
        pairs.append(F.struct(F.lit("player").alias("kind"), F.col(f"player{n}_id").alias("id"), F.col(f"player{n}_name").alias("name")))
        pairs.append(F.struct(F.lit("team").alias("kind"), F.col(f"player{n}_team_id").alias("id"), F.col(f"player{n}_team_nickname").alias("name")))
    counted = (
        valid_events(game_events)
        .select(F.inline(F.array_distinct(F.array(*pairs))))
        .where(F.col("id").isNotNull() & (F.col("id") != 0) & present("name"))
        .groupBy("kind", "id", "name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # One row per (kind, id, name) here, so each window holds one id's names.
    w = Window.partitionBy("kind", "id")
    return (
        counted.withColumn("_names", F.count(F.lit(1)).over(w))
        .where(F.col("_names") >= 2)
        .drop("_names")
    )


def scoring_plays(game_events: DataFrame) -> DataFrame:
    """One clean row per distinct scoring play, with both point readings and the parsed score."""
    visitor, home = score_parts("score")
    return (
        distinct_events(game_events)
        .where(scoring_event())
        .select(
            "game_id",
            "eventnum",
            "eventid",
            "period",
            F.when(F.coalesce(F.col("visitordescription").contains("PTS"), F.lit(False)), "visitor")
            .otherwise("home")
            .alias("side"),
            F.col("player1_id").alias("player_id"),
            strict_points().alias("strict_points"),
            loose_points().alias("loose_points"),
            visitor.alias("visitor_score"),
            home.alias("home_score"),
        )
    )


# --- SQL statements of the same results, for DuckDB over a view ``game_events`` ---

VALID_EVENTS_CTE = """WITH ev AS (
  SELECT * FROM game_events
  WHERE eventid IS NOT NULL AND eventnum IS NOT NULL AND period IS NOT NULL AND game_id IS NOT NULL AND game_id <> ''
)"""

_ALL = ", ".join(EVENT_NAMES)

CLEAN_EVENT_TABLE_SQL = VALID_EVENTS_CTE + f"""
SELECT {_ALL}, count(*) AS copies FROM ev GROUP BY ALL"""

SHIFTED_ROW_QUARANTINE_SQL = f"""WITH rows AS (
  SELECT {_ALL}, count(*) AS copies FROM game_events GROUP BY ALL
), flagged AS (
  SELECT game_id, eventnum, eventid, copies,
    CASE WHEN coalesce(upper(game_id) = 'GAME_ID', false) THEN 'header'
         WHEN eventid IS NULL AND (game_id IS NULL OR game_id = '') THEN 'empty'
         WHEN period IS NULL OR period < 1 OR period > 10 THEN 'bad_period'
         WHEN NOT coalesce(regexp_full_match(pctimestring, '[0-9]+:[0-9][0-9]'), false) THEN 'bad_clock'
         WHEN player1_id IS NULL THEN 'bad_player' END AS reason
  FROM rows
)
SELECT game_id, eventnum, eventid, reason, copies FROM flagged WHERE reason IS NOT NULL"""

EVENTID_ORDER_CONFLICTS_SQL = VALID_EVENTS_CTE + f""",
d AS (SELECT DISTINCT {_ALL} FROM ev),
o AS (
  SELECT game_id, eventnum, eventid,
    coalesce(eventid < lag(eventid) OVER (PARTITION BY game_id ORDER BY eventnum, eventid), false) AS inv
  FROM d
), per_num AS (
  SELECT game_id, eventnum, count(*) AS n, sum(inv::BIGINT) AS inv FROM o GROUP BY game_id, eventnum
)
SELECT game_id, sum(inv)::BIGINT AS inversions, sum((n > 1)::BIGINT)::BIGINT AS repeated_eventnum
FROM per_num GROUP BY game_id HAVING sum(inv) > 0"""

ID_NAME_CONFLICTS_SQL = VALID_EVENTS_CTE + """,
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS event_row FROM ev),
pairs AS (
  SELECT event_row, 'player' AS kind, player1_id AS id, player1_name AS name FROM numbered
  UNION SELECT event_row, 'team', player1_team_id, player1_team_nickname FROM numbered
  UNION SELECT event_row, 'player', player2_id, player2_name FROM numbered
  UNION SELECT event_row, 'team', player2_team_id, player2_team_nickname FROM numbered
  UNION SELECT event_row, 'player', player3_id, player3_name FROM numbered
  UNION SELECT event_row, 'team', player3_team_id, player3_team_nickname FROM numbered
), counted AS (
  SELECT kind, id, name, count(*) AS rows FROM pairs
  WHERE id IS NOT NULL AND id <> 0 AND name IS NOT NULL AND name <> '' GROUP BY kind, id, name
)
SELECT kind, id, name, rows FROM counted
QUALIFY count(*) OVER (PARTITION BY kind, id) >= 2"""

SCORING_PLAYS_SQL = VALID_EVENTS_CTE + rf""",
d AS (SELECT DISTINCT {_ALL} FROM ev),
s AS (SELECT *, string_split(replace(score, ' ', ''), '-') AS parts FROM d
      WHERE coalesce(contains(homedescription, 'PTS'), false) OR coalesce(contains(visitordescription, 'PTS'), false))
SELECT game_id, eventnum, eventid, period,
  CASE WHEN coalesce(contains(visitordescription, 'PTS'), false) THEN 'visitor' ELSE 'home' END AS side,
  player1_id AS player_id,
  coalesce(TRY_CAST(nullif(regexp_extract(visitordescription, '(?s).*\((\d+) PTS\)', 1), '') AS INTEGER),
           TRY_CAST(nullif(regexp_extract(homedescription, '(?s).*\((\d+) PTS\)', 1), '') AS INTEGER)) AS strict_points,
  TRY_CAST(nullif(regexp_extract(CASE WHEN coalesce(contains(homedescription, 'PTS'), false) THEN homedescription ELSE visitordescription END,
           '(\d+) PTS', 1), '') AS INTEGER) AS loose_points,
  CASE WHEN regexp_full_match(parts[1], '[0-9]+') THEN TRY_CAST(parts[1] AS INTEGER) END AS visitor_score,
  CASE WHEN regexp_full_match(parts[2], '[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS home_score
FROM s"""
