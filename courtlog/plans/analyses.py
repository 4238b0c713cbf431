"""The six season questions, and the full tables behind them.

* best_period_per_team  -- each team's best quarter, from quarter-end scores.
* top_scorer            -- the player name with the most points.
* top_teams             -- the five highest-scoring teams, ties included.
* avg_points_per_period -- average points of both teams per period.
* high_scorer_share     -- share of players with a 40-point game.
* losses_per_team       -- games lost per team, from the last score margin.

Each takes an event DataFrame (the valid rows of the event table, or the
current feed log) and returns a lazy DataFrame; the caller chooses the action.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.functions import loose_points, round_ratio, scoring_event
from courtlog.operators import argmax_label, top_k_with_ties, unpivot_sides
from courtlog.plans import games, players
from courtlog.plans.events import VALID_EVENTS_CTE
from courtlog.sources.feed import FEED_LOG_CTE


def team_totals(events: DataFrame) -> DataFrame:
    """Points credited to each team (NULL is a team) over all games, and games credited."""
    credited = unpivot_sides(
        games.game_final_scores(events),
        ["game_id"],
        [("visitor_team", "visitor_points"), ("home_team", "home_points")],
        ("team_name", "points"),
    )
    return credited.groupBy("team_name").agg(
        F.sum("points").alias("total_score"), F.count(F.lit(1)).alias("games")
    )


def team_totals_ranked(events: DataFrame) -> DataFrame:
    """Every team's total with its rank (1 + teams with a greater total; NULL last).

    The ranking window runs over one row per team, a table whose size is the
    number of teams in the league, not the number of events.
    """
    return top_k_with_ties(team_totals(events), "total_score", k=2**31 - 1).select(
        "team_name", "total_score", "games", "rank"
    )


def top_teams(events: DataFrame, k: int = 5) -> DataFrame:
    """Teams whose rank by total points is at most k; ties at rank k give more rows."""
    return top_k_with_ties(team_totals(events), "total_score", k).select(
        "team_name", "total_score", "rank"
    )


def period_totals(events: DataFrame) -> DataFrame:
    """Per period: summed points of both sides, and the number of games with that period."""
    pts = games.period_points_per_game(events)
    both = F.col("visitor_points") + F.col("home_points")
    return pts.groupBy("period").agg(
        F.sum(both).alias("total_score"), F.count(F.lit(1)).alias("total_games")
    )


def avg_points_per_period(events: DataFrame) -> DataFrame:
    """Average points per game in each period (overtime included), rounded half up to 2 places."""
    return period_totals(events).select(
        F.col("period").alias("quarter"),
        round_ratio(F.coalesce(F.col("total_score"), F.lit(0)), "total_games").alias("average_score"),
    )


def best_period_per_team(events: DataFrame) -> DataFrame:
    """Each team's quarter (1-4) with the most points over all games; earliest on ties."""
    per_game = games.team_period_points(events).where(F.col("points").isNotNull())
    per_quarter = per_game.groupBy("team", "period").agg(F.sum("points").alias("points"))
    return argmax_label(per_quarter, ["team"], "period", "points")


def top_scorer(events: DataFrame) -> DataFrame:
    """The player name with the most points, summing last running totals per game.

    At most one row: ties go to the smallest name, and there is no row when
    no total exceeds 0. The final ordering is a top-1 that Spark runs per
    partition before merging, never a global sort.
    """
    totals = players.player_name_game_points(events).groupBy("player_name").agg(
        F.sum("points").alias("total_points")
    )
    return (
        totals.where(F.col("total_points") > 0)
        .orderBy(F.col("total_points").desc(), F.col("player_name").asc())
        .limit(1)
    )


def high_scorer_share(events: DataFrame, threshold: int = 40, count_placeholder: bool = False) -> DataFrame:
    """Distinct players with ``threshold`` points in some game, as a share of all players.

    Exactly one row. The log is read once: every event contributes its
    player ids to the population, and its scorer's loose running total to
    the (game, player) latest total; one aggregate keyed by (tag, player,
    game) does both, and a global aggregate counts each tag.
    """
    slots = F.array(*[F.col(c) for c in players.PLAYER_SLOTS])
    keep_zero = F.lit(count_placeholder) & F.exists(slots, lambda x: x != 0)
    population = F.transform(
        F.filter(slots, lambda x: x.isNotNull() & ((x != 0) | keep_zero)),
        lambda x: F.struct(
            F.lit("all").alias("tag"), x.alias("player_id"), F.lit(None).cast("string").alias("game_id"),
            F.lit(None).cast("int").alias("points"), F.lit(None).cast("struct<eventid:int,eventnum:int>").alias("at"),
        ),
    )
    points = loose_points()
    scorer = F.when(
        scoring_event() & F.col("player1_id").isNotNull() & (F.col("player1_id") != 0) & points.isNotNull(),
        F.array(
            F.struct(
                F.lit("top").alias("tag"), F.col("player1_id").alias("player_id"), F.col("game_id"),
                points.alias("points"), F.struct("eventid", "eventnum").alias("at"),
            )
        ),
    ).otherwise(F.array())
    tagged = events.select(F.inline(F.concat(population, scorer)))
    latest = tagged.groupBy("tag", "player_id", "game_id").agg(F.max_by("points", "at").alias("points"))
    members = latest.where((F.col("tag") == "all") | (F.col("points") >= threshold)).select("tag", "player_id").distinct()
    counts = members.agg(
        F.coalesce(F.sum((F.col("tag") == "all").cast("long")), F.lit(0)).alias("total_players"),
        F.coalesce(F.sum((F.col("tag") == "top").cast("long")), F.lit(0)).alias("qualifying_players"),
    )
    return counts.select(
        "total_players",
        "qualifying_players",
        round_ratio(F.col("qualifying_players") * 100, "total_players").alias("percentage"),
    )


def losses_per_team(events: DataFrame, text_order: bool = False) -> DataFrame:
    """Games lost per team; a drawn final margin counts under a NULL loser.

    ``text_order`` orders events by eventid as text instead of as a number.
    """
    outcomes = games.game_outcomes(events, text_order=text_order)
    return outcomes.groupBy("loser").agg(F.count(F.lit(1)).alias("losses"))


def scored_plays(log: DataFrame) -> DataFrame:
    """The plays that count for points and results, which score or show a score or margin, with the columns needed for them."""
    return log.where(scoring_event() | F.col("score").isNotNull() | F.col("scoremargin").isNotNull()).select(
        "game_id", "eventid", "eventnum", "period", "pctimestring", "homedescription", "visitordescription",
        "score", "scoremargin", "player1_name", "player1_team_nickname",
    )


def season_answers(log: DataFrame, plays: DataFrame | None = None) -> DataFrame:
    """The answers to all six season questions in one table: question, subject, period and value.

    The subject is a team or player, the period a quarter; both are NULL where
    a question has none. ``plays`` are the stored ``scored_plays`` of the log:
    with them, only the share of high scorers, which counts all players, reads the whole log.
    """
    plays = log if plays is None else plays

    def answer(question: str, found: DataFrame, value: str, subject: str | None = None, period: str | None = None) -> DataFrame:
        return found.select(
            F.lit(question).alias("question"), (F.col(subject) if subject else F.lit(None)).cast("string").alias("subject"),
            (F.col(period) if period else F.lit(None)).cast("int").alias("period"), F.col(value).cast("double").alias("value"))

    answers = [
        answer("best_period", best_period_per_team(plays), "points", "team", "period"),
        answer("top_scorer", top_scorer(plays), "total_points", "player_name"),
        answer("top_teams", top_teams(plays), "total_score", "team_name"),
        answer("period_average", avg_points_per_period(plays), "average_score", period="quarter"),
        answer("high_scorers", high_scorer_share(log), "percentage"),
        answer("losses", losses_per_team(plays), "losses", "loser"),
    ]
    return reduce(DataFrame.unionByName, answers)


# --- SQL statements of the same results, for DuckDB ---------------------------------

def sql_team_totals(src: str) -> str:
    return f"""SELECT team_name, sum(points)::BIGINT AS total_score, count(*) AS games FROM (
    SELECT visitor_team AS team_name, visitor_points AS points FROM ({games.sql_game_final_scores(src)})
    UNION ALL SELECT home_team, home_points FROM ({games.sql_game_final_scores(src)}))
  GROUP BY team_name"""


TEAM_TOTALS_RANKED_SQL = VALID_EVENTS_CTE + f"""
SELECT team_name, total_score, games, rank() OVER (ORDER BY total_score DESC NULLS LAST)::INTEGER AS rank
FROM ({sql_team_totals("ev")})"""

TOP_TEAMS_SQL = VALID_EVENTS_CTE + f"""
SELECT team_name, total_score, rank FROM (
  SELECT team_name, total_score, rank() OVER (ORDER BY total_score DESC NULLS LAST)::INTEGER AS rank
  FROM ({sql_team_totals("ev")}))
WHERE rank <= 5"""

PERIOD_TOTALS_SQL = VALID_EVENTS_CTE + f"""
SELECT period, sum(visitor_points + home_points)::BIGINT AS total_score, count(*) AS total_games
FROM ({games.sql_period_points("ev")}) GROUP BY period"""

AVG_POINTS_PER_PERIOD_SQL = VALID_EVENTS_CTE + f""",
t AS (SELECT period, coalesce(sum(visitor_points + home_points), 0)::BIGINT AS total, count(*)::BIGINT AS games
      FROM ({games.sql_period_points("ev")}) GROUP BY period)
SELECT period AS quarter,
  sign(total) * ((abs(total) * 200 + games) // (2 * games))::DOUBLE / 100 AS average_score
FROM t"""

BEST_PERIOD_PER_TEAM_SQL = FEED_LOG_CTE + f""",
q AS (SELECT team, period, sum(points)::BIGINT AS points FROM ({games.sql_team_period_points("feed_log")})
      WHERE points IS NOT NULL GROUP BY team, period)
SELECT team, period, points FROM q
QUALIFY row_number() OVER (PARTITION BY team ORDER BY points DESC, period) = 1"""

TOP_SCORER_SQL = FEED_LOG_CTE + f""",
s AS (
  SELECT game_id, player1_name AS player_name, {players.SQL_STRICT_POINTS} AS points, eventid, eventnum
  FROM feed_log WHERE {players.SQL_SCORING}
),
pg AS (
  SELECT * FROM s WHERE points IS NOT NULL AND player_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, player_name ORDER BY eventid DESC, eventnum DESC, points DESC) = 1
)
SELECT player_name, sum(points)::BIGINT AS total_points FROM pg GROUP BY player_name
HAVING sum(points) > 0 ORDER BY total_points DESC, player_name LIMIT 1"""

HIGH_SCORER_SHARE_SQL = FEED_LOG_CTE + f""",
pop AS ({players.sql_distinct_participants("feed_log")}),
top AS (SELECT DISTINCT player_id FROM ({players.sql_latest_loose_points("feed_log")}) WHERE points >= 40),
c AS (SELECT (SELECT count(*) FROM pop) AS total_players, (SELECT count(*) FROM top) AS qualifying_players)
SELECT total_players, qualifying_players,
  CASE WHEN total_players > 0 THEN ((qualifying_players * 20000 + total_players) // (2 * total_players))::DOUBLE / 100 END AS percentage
FROM c"""

LOSSES_PER_TEAM_SQL = FEED_LOG_CTE + f"""
SELECT loser, count(*) AS losses FROM ({games.sql_game_outcomes("feed_log")}) GROUP BY loser"""
