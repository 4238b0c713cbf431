"""Per-player figures read from the running totals in the play text.

A scorer's running game total is written in the description as "(N PTS)".
The player's points in a game are the total on their last scoring row, not
the maximum: a total printed too high is corrected on the next basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlog.functions import (
    clock_seconds,
    loose_points,
    scoring_event,
    strict_points,
)
from courtlog.operators import latest_per_key
from courtlog.plans.events import VALID_EVENTS_CTE
from courtlog.sources.feed import FEED_LOG_CTE

PLAYER_SLOTS = ("player1_id", "player2_id", "player3_id")


def _acting_player_known() -> F.Column:
    return F.col("player1_id").isNotNull() & (F.col("player1_id") != 0)


def player_game_points(events: DataFrame) -> DataFrame:
    """Points of each player id in each game: the strict total on their last scoring row."""
    scored = events.where(scoring_event() & _acting_player_known()).select(
        "game_id",
        F.col("player1_id").alias("player_id"),
        F.col("player1_name").alias("player_name"),
        "eventid",
        "eventnum",
        strict_points().alias("points"),
    )
    return latest_per_key(
        scored.where(F.col("points").isNotNull()),
        ["game_id", "player_id"],
        ["eventid", "eventnum", "points", "player_name"],
        ["player_name", "points"],
    ).select("game_id", "player_id", "player_name", "points")


def player_name_game_points(events: DataFrame) -> DataFrame:
    """Points per (game, player name), the last strict total by eventid.

    Players who share a name are one player here, as in the season
    top-scorer report, which is keyed by name.
    """
    scored = events.where(scoring_event()).select(
        "game_id",
        F.col("player1_name").alias("player_name"),
        "eventid",
        "eventnum",
        strict_points().alias("points"),
    )
    return latest_per_key(
        scored.where(F.col("points").isNotNull() & F.col("player_name").isNotNull()),
        ["game_id", "player_name"],
        ["eventid", "eventnum", "points"],
        ["points"],
    )


def latest_points_per_player_id(events: DataFrame) -> DataFrame:
    """Latest loose running total per (game, player id), by eventid."""
    scored = events.where(scoring_event() & _acting_player_known()).select(
        "game_id",
        F.col("player1_id").alias("player_id"),
        "eventid",
        "eventnum",
        loose_points().alias("points"),
    )
    return latest_per_key(
        scored.where(F.col("points").isNotNull()),
        ["game_id", "player_id"],
        ["eventid", "eventnum", "points"],
        ["points"],
    )


def high_scorer_games(events: DataFrame, threshold: int = 40) -> DataFrame:
    """Every (game, player) whose latest loose total reached the threshold."""
    return latest_points_per_player_id(events).where(F.col("points") >= threshold)


def distinct_participants(events: DataFrame, count_placeholder: bool = False) -> DataFrame:
    """Distinct player ids found in any of the three player slots.

    Id 0 marks "nobody" and is excluded, unless ``count_placeholder`` is set:
    then 0 is kept when it appears on an event where some slot is non-zero.
    """
    slots = F.array(*[F.col(c) for c in PLAYER_SLOTS])
    someone = F.exists(slots, lambda x: x != 0)
    keep_zero = F.lit(count_placeholder) & someone
    kept = F.filter(slots, lambda x: x.isNotNull() & ((x != 0) | keep_zero))
    return events.select(F.explode(kept).alias("player_id")).distinct()


def player_season_totals(events: DataFrame) -> DataFrame:
    """Season scoring line per player id.

    games scored in, total and average points, best game, 40-point games,
    and the player's most frequent name (smallest on ties; rows without a
    name do not vote). Namesakes on different ids stay separate.
    """
    per_game = player_game_points(events)
    # One chain: per (player, name) counts and sums, then per player. The
    # second grouping reuses the first one's partitioning by player_id.
    per_name = per_game.groupBy("player_id", "player_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("points").alias("_points"),
        F.max("points").alias("_best"),
        F.sum((F.col("points") >= 40).cast("long")).alias("_forty"),
    )
    named = F.when(F.col("player_name").isNotNull(), F.struct(-F.col("_n"), F.col("player_name")))
    totals = per_name.groupBy("player_id").agg(
        F.min_by("player_name", named).alias("player_name"),
        F.sum("_n").alias("games"),
        F.sum("_points").alias("total_points"),
        F.max("_best").alias("best_game"),
        F.sum("_forty").alias("forty_point_games"),
    )
    return totals.select(
        "player_id",
        "player_name",
        "games",
        "total_points",
        (F.col("total_points") / F.col("games")).alias("avg_points"),
        "best_game",
        "forty_point_games",
    )


def assist_pairs(distinct_rows: DataFrame) -> DataFrame:
    """How often each passer set up each scorer.

    Input: distinct valid events. An assisted basket is a scoring play whose
    text also names an assist ("AST"), with two known players of one team.
    """
    def marked(c: str) -> F.Column:
        return F.coalesce(F.col(c).contains("PTS") & F.col(c).contains("AST"), F.lit(False))

    p1, p2 = F.col("player1_id"), F.col("player2_id")
    assisted = distinct_rows.where(
        (marked("homedescription") | marked("visitordescription"))
        & p1.isNotNull() & (p1 != 0) & p2.isNotNull() & (p2 != 0)
        & F.col("player1_team_id").isNotNull()
        & (F.col("player1_team_id") == F.col("player2_team_id"))
    )
    per_game = assisted.groupBy(p2.alias("passer_id"), p1.alias("scorer_id"), "game_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_game.groupBy("passer_id", "scorer_id").agg(
        F.sum("_n").alias("assists"), F.count(F.lit(1)).alias("games")
    )


def clutch_scoring(events: DataFrame, last_seconds: int = 120, from_period: int = 4) -> DataFrame:
    """Points each player scored in the last two minutes of the fourth period and overtime.

    A scoring play's increment is its strict total minus the player's previous
    non-NULL total in the game (0 before the first). The window holds one
    player's scoring plays in one game.
    """
    scored = events.where(scoring_event() & _acting_player_known()).select(
        "game_id",
        F.col("player1_id").alias("player_id"),
        "eventid",
        "eventnum",
        "period",
        clock_seconds("pctimestring").alias("_secs"),
        strict_points().alias("_pts"),
    )
    w = (
        Window.partitionBy("game_id", "player_id")
        .orderBy("eventid", "eventnum")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev = F.coalesce(F.last("_pts", ignorenulls=True).over(w), F.lit(0))
    clutch = (F.col("period") >= from_period) & (F.col("_secs") <= last_seconds)
    stepped = scored.withColumn("_inc", F.col("_pts") - prev).where(clutch)
    per_game = stepped.groupBy("player_id", "game_id").agg(F.sum("_inc").alias("_pts"))
    return per_game.groupBy("player_id").agg(
        F.coalesce(F.sum("_pts"), F.lit(0)).cast("long").alias("clutch_points"),
        F.count(F.lit(1)).alias("clutch_games"),
    )


# --- SQL statements of the same results, for DuckDB ---------------------------------

SQL_STRICT_POINTS = r"""coalesce(
    TRY_CAST(nullif(regexp_extract(visitordescription, '(?s).*\((\d+) PTS\)', 1), '') AS INTEGER),
    TRY_CAST(nullif(regexp_extract(homedescription, '(?s).*\((\d+) PTS\)', 1), '') AS INTEGER))"""
SQL_LOOSE_POINTS = r"""TRY_CAST(nullif(regexp_extract(
    CASE WHEN coalesce(contains(homedescription, 'PTS'), false) THEN homedescription ELSE visitordescription END,
    '(\d+) PTS', 1), '') AS INTEGER)"""
SQL_SCORING = "(coalesce(contains(homedescription, 'PTS'), false) OR coalesce(contains(visitordescription, 'PTS'), false))"


def sql_player_game_points(src: str) -> str:
    return f"""SELECT game_id, player1_id AS player_id, player1_name AS player_name, {SQL_STRICT_POINTS} AS points
  FROM {src} WHERE {SQL_SCORING} AND player1_id IS NOT NULL AND player1_id <> 0 AND {SQL_STRICT_POINTS} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, player1_id
    ORDER BY eventid DESC, eventnum DESC, points DESC, player_name DESC NULLS LAST) = 1"""


def sql_latest_loose_points(src: str) -> str:
    return f"""SELECT game_id, player1_id AS player_id, {SQL_LOOSE_POINTS} AS points
  FROM {src} WHERE {SQL_SCORING} AND player1_id IS NOT NULL AND player1_id <> 0 AND {SQL_LOOSE_POINTS} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, player1_id ORDER BY eventid DESC, eventnum DESC, points DESC) = 1"""


def sql_distinct_participants(src: str) -> str:
    return f"""SELECT DISTINCT player_id FROM (
    SELECT player1_id AS player_id FROM {src} UNION ALL SELECT player2_id FROM {src} UNION ALL SELECT player3_id FROM {src})
  WHERE player_id IS NOT NULL AND player_id <> 0"""


PLAYER_GAME_POINTS_SQL = VALID_EVENTS_CTE + "\n" + sql_player_game_points("ev")
LATEST_POINTS_PER_PLAYER_ID_SQL = FEED_LOG_CTE + "\n" + sql_latest_loose_points("feed_log")
HIGH_SCORER_GAMES_SQL = FEED_LOG_CTE + f"\nSELECT * FROM ({sql_latest_loose_points('feed_log')}) WHERE points >= 40"
DISTINCT_PARTICIPANTS_SQL = FEED_LOG_CTE + "\n" + sql_distinct_participants("feed_log")

PLAYER_SEASON_TOTALS_SQL = VALID_EVENTS_CTE + f""",
pg AS ({sql_player_game_points("ev")}),
names AS (
  SELECT player_id, player_name FROM (SELECT player_id, player_name, count(*) AS n FROM pg
    WHERE player_name IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY n DESC, player_name) = 1
)
SELECT player_id, names.player_name, count(*) AS games, sum(points)::BIGINT AS total_points,
  sum(points) / count(*) AS avg_points, max(points) AS best_game, sum((points >= 40)::BIGINT)::BIGINT AS forty_point_games
FROM pg LEFT JOIN names USING (player_id) GROUP BY player_id, names.player_name"""

ASSIST_PAIRS_SQL = VALID_EVENTS_CTE + f""",
d AS (SELECT DISTINCT * FROM ev),
a AS (
  SELECT * FROM d
  WHERE (coalesce(contains(homedescription, 'PTS') AND contains(homedescription, 'AST'), false)
         OR coalesce(contains(visitordescription, 'PTS') AND contains(visitordescription, 'AST'), false))
    AND player1_id IS NOT NULL AND player1_id <> 0 AND player2_id IS NOT NULL AND player2_id <> 0
    AND player1_team_id IS NOT NULL AND player1_team_id = player2_team_id
)
SELECT player2_id AS passer_id, player1_id AS scorer_id, count(*) AS assists, count(DISTINCT game_id) AS games
FROM a GROUP BY ALL"""

CLUTCH_SCORING_SQL = FEED_LOG_CTE + f""",
s AS (
  SELECT game_id, player1_id AS player_id, eventid, eventnum, period, pctimestring, {SQL_STRICT_POINTS} AS pts
  FROM feed_log WHERE {SQL_SCORING} AND player1_id IS NOT NULL AND player1_id <> 0
),
i AS (
  SELECT *, pts - coalesce(last_value(pts IGNORE NULLS) OVER (PARTITION BY game_id, player_id ORDER BY eventid, eventnum
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS inc
  FROM s
),
c AS (
  SELECT * FROM i WHERE period >= 4 AND regexp_full_match(pctimestring, '[0-9]+:[0-9][0-9]')
    AND CAST(split_part(pctimestring, ':', 1) AS INTEGER) * 60 + CAST(split_part(pctimestring, ':', 2) AS INTEGER) <= 120
)
SELECT player_id, coalesce(sum(inc), 0)::BIGINT AS clutch_points, count(DISTINCT game_id) AS clutch_games
FROM c GROUP BY player_id"""
