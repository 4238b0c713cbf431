"""Box scores from the play text, and the check of final scores against players' points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.functions import has_pts, scoring_event, strict_points
from courtlog.operators import latest_per_key
from courtlog.plans import games
from courtlog.plans.events import SCORING_PLAYS_SQL, VALID_EVENTS_CTE

CREDITS = ("fg_made", "fg_missed", "threes_made", "ft_made", "ft_missed", "rebounds", "assists", "steals", "blocks", "turnovers", "fouls")


def player_box_scores(events: DataFrame) -> DataFrame:
    """Shots, free throws, rebounds and the other counts of each player in each game.

    ``events`` holds each event once. Points are added up from the made
    shots, so a wrong running total in the text changes nothing.
    """
    text = F.concat_ws("\n", "homedescription", "visitordescription")

    def says(marker: str) -> F.Column:
        return F.contains(text, F.lit(marker))

    free_throw = says("Free Throw")
    credited = {
        "player1_id": {
            "ft_made": says("PTS") & free_throw,
            "fg_made": says("PTS") & ~free_throw,
            "threes_made": says("PTS") & ~free_throw & says("3PT"),
            "ft_missed": says("MISS") & free_throw,
            "fg_missed": says("MISS") & ~free_throw,
            "rebounds": says("REBOUND"),
            "turnovers": says("Turnover"),
            "fouls": says("FOUL"),
        },
        "player2_id": {"assists": says("PTS") & says("AST"), "steals": says("STEAL")},
        "player3_id": {"blocks": says("BLOCK")},
    }
    slots = [
        F.struct(F.col(slot).alias("player_id"), *[marks.get(name, F.lit(False)).alias(name) for name in CREDITS])
        for slot, marks in credited.items()
    ]
    counted = (
        events.select("game_id", F.inline(F.array(*slots)))
        .where((F.col("player_id") != 0) & F.greatest(*CREDITS))
        .groupBy("game_id", "player_id")
        .agg(*[F.count_if(name).alias(name) for name in CREDITS])
    )
    points = F.col("ft_made") + 2 * F.col("fg_made") + F.col("threes_made")
    return counted.select("game_id", "player_id", points.alias("points"), *CREDITS)


def game_points_reconciliation(events: DataFrame) -> DataFrame:
    """Each side's final score beside the sum of its players' last running totals.

    status is ``match``, ``mismatch`` or, without a final score, ``unknown``.
    Only a player's last total counts, so repeated rows need no removal.
    """
    totals = latest_per_key(
        events.where(scoring_event() & (F.col("player1_id") != 0)).select(
            "game_id",
            F.when(has_pts("visitordescription"), "visitor").otherwise("home").alias("side"),
            F.col("player1_id").alias("player_id"), "eventid", "eventnum", strict_points().alias("points"),
        ).where("points IS NOT NULL"),
        ["game_id", "side", "player_id"], ["eventid", "eventnum", "points"], ["points"],
    )
    by_game = totals.groupBy("game_id").agg(
        *[F.sum(F.when(F.col("side") == side, F.col("points"))).alias(f"_{side}") for side in ("visitor", "home")]
    )
    sides = [
        F.struct(
            F.lit(side).alias("side"), F.col(f"{side}_team").alias("team"), F.col(f"{side}_points").alias("final_points"),
            F.coalesce(F.col(f"_{side}"), F.lit(0)).cast("long").alias("player_points"),
        )
        for side in ("visitor", "home")
    ]
    compared = (
        games.game_final_scores(events).join(by_game, "game_id", "left").select("game_id", F.inline(F.array(*sides)))
        .withColumn("difference", F.col("final_points") - F.col("player_points"))
    )
    status = F.when(F.col("difference").isNull(), "unknown").when(F.col("difference") == 0, "match").otherwise("mismatch")
    return compared.withColumn("status", status)


# --- SQL statements of the same results, for DuckDB over a view ``game_events`` ---

PLAYER_BOX_SCORES_SQL = VALID_EVENTS_CTE + """,
d AS (SELECT *, concat_ws(chr(10), homedescription, visitordescription) AS t FROM (SELECT DISTINCT * FROM ev)),
c AS (
  SELECT game_id, player1_id AS player_id, CASE WHEN t LIKE '%Free Throw%' THEN 'ft_made' ELSE 'fg_made' END AS credit FROM d WHERE t LIKE '%PTS%'
  UNION ALL SELECT game_id, player1_id, 'threes_made' FROM d WHERE t LIKE '%PTS%' AND t LIKE '%3PT%' AND t NOT LIKE '%Free Throw%'
  UNION ALL SELECT game_id, player1_id, CASE WHEN t LIKE '%Free Throw%' THEN 'ft_missed' ELSE 'fg_missed' END FROM d WHERE t LIKE '%MISS%'
  UNION ALL SELECT game_id, player1_id, 'rebounds' FROM d WHERE t LIKE '%REBOUND%'
  UNION ALL SELECT game_id, player1_id, 'turnovers' FROM d WHERE t LIKE '%Turnover%'
  UNION ALL SELECT game_id, player1_id, 'fouls' FROM d WHERE t LIKE '%FOUL%'
  UNION ALL SELECT game_id, player2_id, 'assists' FROM d WHERE t LIKE '%PTS%' AND t LIKE '%AST%'
  UNION ALL SELECT game_id, player2_id, 'steals' FROM d WHERE t LIKE '%STEAL%'
  UNION ALL SELECT game_id, player3_id, 'blocks' FROM d WHERE t LIKE '%BLOCK%'
)
SELECT game_id, player_id,
  count(*) FILTER (credit = 'ft_made') + 2 * count(*) FILTER (credit = 'fg_made') + count(*) FILTER (credit = 'threes_made') AS points,
  """ + ", ".join(f"count(*) FILTER (credit = '{name}') AS {name}" for name in CREDITS) + """
FROM c WHERE player_id <> 0 GROUP BY game_id, player_id"""

GAME_POINTS_RECONCILIATION_SQL = f"""WITH plays AS ({SCORING_PLAYS_SQL}),
finals AS ({VALID_EVENTS_CTE} {games.sql_game_final_scores("ev")}),
last_totals AS (
  SELECT game_id, side, strict_points FROM plays WHERE strict_points IS NOT NULL AND player_id <> 0
  QUALIFY row_number() OVER (PARTITION BY game_id, side, player_id ORDER BY eventid DESC, eventnum DESC, strict_points DESC) = 1
), sums AS (SELECT game_id, side, sum(strict_points)::BIGINT AS total FROM last_totals GROUP BY game_id, side),
sides AS (
  SELECT game_id, 'visitor' AS side, visitor_team AS team, visitor_points AS final_points FROM finals
  UNION ALL SELECT game_id, 'home', home_team, home_points FROM finals
)
SELECT game_id, side, team, final_points, coalesce(total, 0) AS player_points, final_points - coalesce(total, 0) AS difference,
  CASE WHEN final_points IS NULL THEN 'unknown' WHEN final_points = coalesce(total, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM sides LEFT JOIN sums USING (game_id, side)"""
