"""Reports that follow the season's calendar: delivery audit, rest days and streaks.

The schedule gives each game its date and its series. A team plays at most
once a day in a series, so the windows here, one per team and series, hold
no more rows than a season has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlog.functions import present
from courtlog.plans import games
from courtlog.plans.events import VALID_EVENTS_CTE
from courtlog.plans.ratings import decided_games
from courtlog.sources.feed import FEED_LOG_CTE

REGULAR_PERIODS = 4


def game_delivery_audit(schedule: DataFrame, game_events: DataFrame, log: DataFrame) -> DataFrame:
    """Every game of the schedule, the event table or the feed, and whether it arrived whole.

    status is ``missing`` (no events anywhere), ``unscheduled``, ``unfinished``
    (the fourth period was not reached) or ``delivered``. The three inputs are
    stacked and grouped once by game.
    """
    loaded = game_events.where("eventid IS NOT NULL AND eventnum IS NOT NULL AND period IS NOT NULL")
    in_table = loaded.groupBy("game_id", "eventnum").agg(F.max("period").alias("period"))
    stacked = (
        in_table.select("game_id", "period", F.lit("table").alias("origin"))
        .unionByName(log.select("game_id", "period", F.lit("feed").alias("origin")))
        .unionByName(schedule.select("game_id", "game_date", F.lit("schedule").alias("origin")), allowMissingColumns=True)
    )
    per_game = stacked.where(present("game_id")).groupBy("game_id").agg(
        F.max("game_date").alias("game_date"),
        F.count_if(F.col("origin") == "table").alias("table_events"),
        F.count_if(F.col("origin") == "feed").alias("feed_events"),
        F.max("period").alias("last_period"),
        F.max(F.col("origin") == "schedule").alias("_scheduled"),
    )
    status = (
        F.when(F.col("table_events") + F.col("feed_events") == 0, "missing")
        .when(~F.col("_scheduled"), "unscheduled")
        .when(F.coalesce(F.col("last_period"), F.lit(0)) < REGULAR_PERIODS, "unfinished")
        .otherwise("delivered")
    )
    return per_game.withColumn("status", status).drop("_scheduled")


def dated_results(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Two rows per decided game with a date, one for each team: own and the opponent's points."""
    dated = schedule.where("series_id IS NOT NULL AND game_date IS NOT NULL")
    sides = [
        F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{own}_points").alias("points"), F.col(f"{other}_points").alias("conceded"))
        for own, other in (("visitor", "home"), ("home", "visitor"))
    ]
    return decided_games(events).join(dated, "game_id").select("series_id", "game_date", "game_id", F.inline(F.array(*sides)))


def rest_days_effect(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Results by the days a team rested since its last game in the series; NULL for its first."""
    # The frame ends the day before, so games of one day share their rest.
    earlier = Window.partitionBy("series_id", "team").orderBy(F.unix_date("game_date")).rangeBetween(Window.unboundedPreceding, -1)
    rested = dated_results(events, schedule).withColumn(
        "rest_days", F.date_diff("game_date", F.max("game_date").over(earlier)) - 1
    )
    return rested.groupBy("rest_days").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("points") > F.col("conceded")).alias("wins"),
        F.count_if(F.col("points") < F.col("conceded")).alias("losses"),
        F.avg("points").alias("avg_points"),
        F.avg(F.col("points") - F.col("conceded")).alias("avg_margin"),
    )


def team_streaks(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each team's runs of wins and of losses in calendar order; a draw ends a run."""
    season = Window.partitionBy("series_id", "team").orderBy("game_date", "game_id")
    result = F.when(F.col("points") > F.col("conceded"), "win").when(F.col("points") < F.col("conceded"), "loss").otherwise("draw")
    played = dated_results(events, schedule).withColumn("result", result)
    turned = played.withColumn("_turn", (F.col("result") != F.lag("result", 1, "").over(season)).cast("int"))
    return (
        turned.withColumn("_streak", F.sum("_turn").over(season))
        .where(F.col("result") != "draw")
        .groupBy("series_id", "team", "_streak")
        .agg(
            F.min(F.struct("game_date", "game_id")).alias("_first"),
            F.max("game_date").alias("last_date"),
            F.first("result").alias("result"),
            F.count(F.lit(1)).alias("games"),
        )
        .select(
            "series_id", "team", F.col("_first.game_id").alias("first_game_id"),
            F.col("_first.game_date").alias("first_date"), "last_date", "result", "games",
        )
    )


# --- SQL statements of the same results, for DuckDB ---------------------------------

GAME_DELIVERY_AUDIT_SQL = FEED_LOG_CTE + """,
t AS (
  SELECT game_id, count(DISTINCT eventnum) AS n, max(period) AS p FROM game_events
  WHERE eventid IS NOT NULL AND eventnum IS NOT NULL AND period IS NOT NULL GROUP BY game_id
), f AS (SELECT game_id, count(*) AS n, max(period) AS p FROM feed_log GROUP BY game_id),
ids AS (SELECT game_id FROM t UNION SELECT game_id FROM f UNION SELECT game_id FROM game_schedule)
SELECT i.game_id, s.game_date, coalesce(t.n, 0) AS table_events, coalesce(f.n, 0) AS feed_events,
  greatest(t.p, f.p) AS last_period,
  CASE WHEN t.n IS NULL AND f.n IS NULL THEN 'missing' WHEN s.game_id IS NULL THEN 'unscheduled'
       WHEN coalesce(greatest(t.p, f.p), 0) < 4 THEN 'unfinished' ELSE 'delivered' END AS status
FROM ids i LEFT JOIN t USING (game_id) LEFT JOIN f USING (game_id) LEFT JOIN game_schedule s USING (game_id)
WHERE i.game_id <> ''"""

_SIDES_CTE = VALID_EVENTS_CTE + f""",
played AS (
  SELECT * FROM ({games.sql_game_final_scores("ev")}) JOIN game_schedule USING (game_id)
  WHERE visitor_team <> home_team AND visitor_points IS NOT NULL AND home_points IS NOT NULL
    AND series_id IS NOT NULL AND game_date IS NOT NULL
), sides AS (
  SELECT series_id, game_date, game_id, visitor_team AS team, visitor_points - home_points AS margin, visitor_points AS points FROM played
  UNION ALL SELECT series_id, game_date, game_id, home_team, home_points - visitor_points, home_points FROM played
)"""

REST_DAYS_EFFECT_SQL = _SIDES_CTE + """
SELECT rest_days, count(*) AS games, count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
  avg(points) AS avg_points, avg(margin) AS avg_margin
FROM (SELECT *, game_date - (SELECT max(b.game_date) FROM sides b
        WHERE b.series_id = a.series_id AND b.team = a.team AND b.game_date < a.game_date) - 1 AS rest_days FROM sides a)
GROUP BY rest_days"""

TEAM_STREAKS_SQL = _SIDES_CTE + """,
numbered AS (
  SELECT *, sign(margin) AS s,
    row_number() OVER (PARTITION BY series_id, team ORDER BY game_date, game_id)
      - row_number() OVER (PARTITION BY series_id, team, sign(margin) ORDER BY game_date, game_id) AS island
  FROM sides
)
SELECT series_id, team, arg_min(game_id, (game_date, game_id)) AS first_game_id, min(game_date) AS first_date,
  max(game_date) AS last_date, CASE WHEN s > 0 THEN 'win' ELSE 'loss' END AS result, count(*) AS games
FROM numbered WHERE s <> 0 GROUP BY series_id, team, s, island"""
