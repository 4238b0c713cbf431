"""When each player was on the floor, rebuilt from the substitutions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlog.sources.feed import FEED_LOG_CTE

SLOTS = ("player1", "player2", "player3")


def _play_points() -> Column:
    """Points of a made shot by its kind, whatever running total the text shows."""
    text = F.concat_ws("\n", "homedescription", "visitordescription")
    made = F.when(text.contains("Free Throw"), 1).when(text.contains("3PT"), 3).otherwise(2)
    return F.when(text.contains("PTS"), made).otherwise(0)


def player_stints(log: DataFrame) -> DataFrame:
    """One row per unbroken time of a player on the floor, with both teams' points meanwhile.

    ``log`` is the current event log; it is read twice, so pass a stored table.
    The feed names no line-ups. A player counts as on the floor from the
    period's first event, unless the first event that names the player there
    brings the player in, and stays until going out or the period's last event.
    Coming in while on the floor, or going out while off it, changes nothing.

    Only a period's baskets and a player's changes in a period are gathered
    into arrays; both are bounded by the length of a period. A task that
    gathers arrays holds the rows it reads, so all other plays are first summed
    up, to one row for a period and one for a player in it.
    """
    changes = F.coalesce(F.col("homedescription").startswith("SUB:"), F.lit(False)) | F.coalesce(F.col("visitordescription").startswith("SUB:"), F.lit(False))
    changes = changes & ~F.col("player1_id").eqNullSafe(F.col("player2_id"))
    plays = log.where("period IS NOT NULL")
    scored = F.col("player1_team_id").isNotNull() & (_play_points() > 0)
    periods = plays.groupBy("game_id", "period", F.when(scored, F.col("player1_team_id")).alias("team_id"), F.when(scored, F.col("eventnum")).alias("basket")).agg(
        F.min("eventnum").alias("first_event"), F.max("eventnum").alias("last_event"), F.sum(_play_points()).alias("points"),
    ).groupBy("game_id", "period").agg(
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
        F.array_agg(F.when(F.col("basket").isNotNull(), F.struct(F.col("basket").alias("eventnum"), "team_id", "points"))).alias("baskets"))

    # comes_in: true or false where the event is a change of this player, else NULL.
    named = plays.select("game_id", "period", "eventnum", F.inline(F.array(*[
        F.struct(
            F.col(f"{slot}_id").alias("player_id"), F.col(f"{slot}_team_id").alias("team_id"),
            F.when(changes & F.lit(slot != "player3"), F.lit(slot == "player2")).alias("comes_in"))
        for slot in SLOTS]))).where("player_id <> 0").groupBy(
            "game_id", "period", "player_id", "comes_in", F.when(F.col("comes_in").isNotNull(), F.col("eventnum")).alias("change"),
    ).agg(F.min("eventnum").alias("eventnum"), F.max("team_id").alias("team_id"))
    in_period = named.groupBy("game_id", "period", "player_id").agg(
        F.max("team_id").alias("team_id"),
        F.min(F.struct("eventnum", (~F.coalesce("comes_in", F.lit(False))).alias("on_before"))).alias("first_named"),
        F.array_sort(F.array_agg(F.when(F.col("comes_in").isNotNull(), F.struct("eventnum", "comes_in")))).alias("changes"),
    ).withColumn("team_id", F.max("team_id").over(Window.partitionBy("game_id", "player_id")))

    start = F.struct(F.col("first_event").alias("eventnum"), F.lit(True).alias("comes_in"))
    whole = in_period.join(periods, ["game_id", "period"]).withColumn(
        "changes", F.when(F.col("first_named.on_before"), F.concat(F.array(start), "changes")).otherwise(F.col("changes")))
    # The first change brings the player in; of equal ones in a row the first counts, so ins and outs alternate.
    turns = whole.withColumn("changes", F.filter("changes", lambda c, i: (i == 0) | (c["comes_in"] != F.get("changes", i - 1)["comes_in"])))
    stint = F.transform(F.filter(F.transform("changes", lambda c, i: F.struct(
        c["comes_in"].alias("on"), c["eventnum"].alias("start_eventnum"),
        F.coalesce(F.get("changes", i + 1)["eventnum"], F.col("last_event")).alias("end_eventnum"))), lambda s: s["on"]), lambda s: s.dropFields("on"))
    stints = turns.select("game_id", "period", "player_id", "team_id", "baskets", F.inline(stint))

    def points(own: bool) -> Column:
        during = F.filter("baskets", lambda b: b["eventnum"].between(F.col("start_eventnum"), F.col("end_eventnum"))
                          & ((b["team_id"] == F.col("team_id")) if own else (b["team_id"] != F.col("team_id"))))
        return F.aggregate(during, F.lit(0).cast("long"), lambda total, b: total + b["points"])

    return stints.select("game_id", "period", "player_id", "start_eventnum", "end_eventnum", "team_id",
                         points(True).alias("points_for"), points(False).alias("points_against"))


# --- SQL statement of the same result, for DuckDB ------------------------------------

PLAYER_STINTS_SQL = FEED_LOG_CTE + """,
plays AS (
  SELECT *, concat_ws(chr(10), homedescription, visitordescription) AS t,
    (coalesce(homedescription LIKE 'SUB:%', false) OR coalesce(visitordescription LIKE 'SUB:%', false))
      AND player1_id IS DISTINCT FROM player2_id AS sub
  FROM feed_log WHERE period IS NOT NULL
), bounds AS (
  SELECT game_id, period, min(eventnum) AS first_event, max(eventnum) AS last_event FROM plays GROUP BY game_id, period
), named AS (
  SELECT game_id, period, eventnum, player1_id AS player_id, player1_team_id AS team_id, CASE WHEN sub THEN 'out' END AS change FROM plays
  UNION ALL SELECT game_id, period, eventnum, player2_id, player2_team_id, CASE WHEN sub THEN 'in' END FROM plays
  UNION ALL SELECT game_id, period, eventnum, player3_id, player3_team_id, NULL FROM plays
), teams AS (
  SELECT game_id, player_id, max(team_id) AS team_id FROM named WHERE player_id <> 0 GROUP BY game_id, player_id
), starters AS (
  SELECT game_id, period, player_id FROM (
    SELECT game_id, period, player_id, eventnum, bool_or(coalesce(change = 'in', false)) AS enters FROM named WHERE player_id <> 0 GROUP BY ALL)
  GROUP BY ALL HAVING NOT arg_min(enters, eventnum)
), steps AS (
  SELECT game_id, period, player_id, eventnum, change, 1 AS step FROM named WHERE player_id <> 0 AND change IS NOT NULL
  UNION ALL SELECT game_id, period, player_id, first_event, 'in', 0 FROM starters JOIN bounds USING (game_id, period)
), turns AS (
  SELECT * FROM steps QUALIFY change IS DISTINCT FROM lag(change) OVER (PARTITION BY game_id, period, player_id ORDER BY eventnum, step)
), stints AS (
  SELECT game_id, period, player_id, change, eventnum AS start_eventnum,
    lead(eventnum) OVER (PARTITION BY game_id, period, player_id ORDER BY eventnum, step) AS next_event FROM turns
), spans AS (
  SELECT s.game_id, s.period, s.player_id, s.start_eventnum, coalesce(s.next_event, b.last_event) AS end_eventnum, t.team_id
  FROM stints s JOIN bounds b USING (game_id, period) JOIN teams t USING (game_id, player_id) WHERE s.change = 'in'
), baskets AS (
  SELECT game_id, period, eventnum, player1_team_id AS team, CASE WHEN t LIKE '%Free Throw%' THEN 1 WHEN t LIKE '%3PT%' THEN 3 ELSE 2 END AS points
  FROM plays WHERE t LIKE '%PTS%'
)
SELECT s.game_id, s.period, s.player_id, s.start_eventnum, s.end_eventnum, s.team_id,
  coalesce(sum(b.points) FILTER (b.team = s.team_id), 0)::BIGINT AS points_for,
  coalesce(sum(b.points) FILTER (b.team <> s.team_id), 0)::BIGINT AS points_against
FROM spans s LEFT JOIN baskets b ON b.game_id = s.game_id AND b.period = s.period AND b.eventnum BETWEEN s.start_eventnum AND s.end_eventnum
GROUP BY s.game_id, s.period, s.player_id, s.start_eventnum, s.end_eventnum, s.team_id"""
