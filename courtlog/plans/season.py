"""Season tables built from each game's final score and period points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.operators import unpivot_sides
from courtlog.plans import games
from courtlog.plans.events import VALID_EVENTS_CTE
from courtlog.sources.feed import FEED_LOG_CTE


def _scored_games(final_scores: DataFrame) -> DataFrame:
    """Final scores with both teams and both points known."""
    return final_scores.where(
        F.col("visitor_team").isNotNull()
        & F.col("home_team").isNotNull()
        & F.col("visitor_points").isNotNull()
        & F.col("home_points").isNotNull()
    )


def team_standings(events: DataFrame) -> DataFrame:
    """Games, wins, losses, points for and against, and win share per team.

    Each game gives one row per side (unpivot, no union), then one
    aggregate per team; partial aggregation keeps a team that plays in many
    games from concentrating rows before the shuffle.
    """
    finals = _scored_games(games.game_final_scores(events))
    sides = finals.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("visitor_team").alias("team"),
                    F.col("visitor_points").alias("own"),
                    F.col("home_points").alias("other"),
                ),
                F.struct(
                    F.col("home_team").alias("team"),
                    F.col("home_points").alias("own"),
                    F.col("visitor_points").alias("other"),
                ),
            )
        )
    )
    agg = sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum((F.col("own") > F.col("other")).cast("long")).alias("wins"),
        F.sum((F.col("own") < F.col("other")).cast("long")).alias("losses"),
        F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against"),
    )
    decided = F.col("wins") + F.col("losses")
    return agg.withColumn("win_pct", F.when(decided > 0, F.col("wins") / decided))


def head_to_head(events: DataFrame) -> DataFrame:
    """Record between each pair of teams that met; team_a is the smaller name."""
    finals = _scored_games(games.game_final_scores(events)).where(
        F.col("visitor_team") != F.col("home_team")
    )
    v_first = F.col("visitor_team") < F.col("home_team")
    a_pts = F.when(v_first, F.col("visitor_points")).otherwise(F.col("home_points"))
    b_pts = F.when(v_first, F.col("home_points")).otherwise(F.col("visitor_points"))
    pairs = finals.select(
        F.least("visitor_team", "home_team").alias("team_a"),
        F.greatest("visitor_team", "home_team").alias("team_b"),
        a_pts.alias("a"),
        b_pts.alias("b"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum((F.col("a") > F.col("b")).cast("long")).alias("wins_a"),
        F.sum((F.col("a") < F.col("b")).cast("long")).alias("wins_b"),
        F.sum(F.col("a").cast("long") - F.col("b")).alias("point_diff"),
    )


def home_court_advantage(events: DataFrame) -> DataFrame:
    """How often and by how much the home team wins; exactly one row."""
    finals = games.game_final_scores(events).where(
        F.col("visitor_points").isNotNull() & F.col("home_points").isNotNull()
    )
    h, v = F.col("home_points"), F.col("visitor_points")
    agg = finals.agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum((h > v).cast("long")), F.lit(0)).alias("home_wins"),
        F.coalesce(F.sum((h < v).cast("long")), F.lit(0)).alias("visitor_wins"),
        F.coalesce(F.sum((h == v).cast("long")), F.lit(0)).alias("level"),
        F.avg((h - v).cast("double")).alias("avg_home_margin"),
    )
    decided = F.col("home_wins") + F.col("visitor_wins")
    return agg.select(
        "games",
        "home_wins",
        "visitor_wins",
        "level",
        F.when(decided > 0, F.col("home_wins") / decided).alias("home_win_share"),
        "avg_home_margin",
    )


def margin_distribution(events: DataFrame) -> DataFrame:
    """Games per final winning margin, overtime games counted separately.

    Whether a game went to overtime is one more column of the final-score
    aggregate, so the events are read once.
    """
    finals = games.game_final_scores(
        events, extra={"overtime": F.coalesce(F.max(F.col("period") > 4), F.lit(False))}
    ).where(F.col("visitor_points").isNotNull() & F.col("home_points").isNotNull())
    return (
        finals.select(
            F.abs(F.col("home_points") - F.col("visitor_points")).alias("abs_margin"),
            "overtime",
        )
        .groupBy("abs_margin", "overtime")
        .agg(F.count(F.lit(1)).alias("games"))
    )


def line_score_pivot(events: DataFrame) -> DataFrame:
    """Box-score line per game: each side's quarters 1-4, overtime, total, and overtimes.

    Conditional aggregates over the game's period rows do the pivot in one
    pass. Overtime is 0 without overtime periods and NULL if one of them has
    NULL points; totals are NULL when any period is NULL.
    """
    pts = games.period_points_per_game(events)
    p = F.col("period")
    ot = p > 4

    def side(prefix: str, column: str) -> list:
        c = F.col(column)
        quarters = [F.max(F.when(p == q, c)).alias(f"{prefix}_q{q}") for q in range(1, 5)]
        any_null_ot = F.max(ot & c.isNull())
        ot_sum = F.when(any_null_ot, None).otherwise(
            F.coalesce(F.sum(F.when(ot, c)), F.lit(0))
        )
        total = F.when(F.max(c.isNull()), None).otherwise(F.sum(c))
        return quarters + [
            ot_sum.cast("int").alias(f"{prefix}_ot"),
            total.cast("int").alias(f"{prefix}_total"),
        ]

    return pts.groupBy("game_id").agg(
        *side("v", "visitor_points"),
        *side("h", "home_points"),
        F.sum(ot.cast("int")).cast("int").alias("overtimes"),
    )


def team_quarter_averages(events: DataFrame) -> DataFrame:
    """Average quarter points per team and quarter, over games where they are known."""
    rows = games.team_period_points(events)
    return rows.groupBy("team", "period").agg(
        F.count("points").alias("games"),
        F.sum("points").alias("total"),
        (F.sum("points") / F.count("points")).alias("avg_points"),
    )


def final_score_sides(events: DataFrame) -> DataFrame:
    """(team, points) per side of each game with a known team and points."""
    return unpivot_sides(
        games.game_final_scores(events),
        ["game_id"],
        [("visitor_team", "visitor_points"), ("home_team", "home_points")],
        ("team", "points"),
    ).where(F.col("team").isNotNull() & F.col("points").isNotNull())


# --- SQL statements of the same results, for DuckDB ---------------------------------

_FINALS = games.sql_game_final_scores("ev")
_SCORED = f"""SELECT * FROM ({_FINALS})
  WHERE visitor_team IS NOT NULL AND home_team IS NOT NULL AND visitor_points IS NOT NULL AND home_points IS NOT NULL"""

TEAM_STANDINGS_SQL = VALID_EVENTS_CTE + f""",
sides AS (
  SELECT visitor_team AS team, visitor_points AS own, home_points AS other FROM ({_SCORED})
  UNION ALL SELECT home_team, home_points, visitor_points FROM ({_SCORED})
), agg AS (
  SELECT team, count(*) AS games, sum((own > other)::BIGINT)::BIGINT AS wins, sum((own < other)::BIGINT)::BIGINT AS losses,
    sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against
  FROM sides GROUP BY team
)
SELECT *, CASE WHEN wins + losses > 0 THEN wins / (wins + losses) END AS win_pct FROM agg"""

HEAD_TO_HEAD_SQL = VALID_EVENTS_CTE + f""",
p AS (
  SELECT least(visitor_team, home_team) AS team_a, greatest(visitor_team, home_team) AS team_b,
    CASE WHEN visitor_team < home_team THEN visitor_points ELSE home_points END AS a,
    CASE WHEN visitor_team < home_team THEN home_points ELSE visitor_points END AS b
  FROM ({_SCORED}) WHERE visitor_team <> home_team
)
SELECT team_a, team_b, count(*) AS games, sum((a > b)::BIGINT)::BIGINT AS wins_a, sum((a < b)::BIGINT)::BIGINT AS wins_b,
  sum(a - b)::BIGINT AS point_diff
FROM p GROUP BY team_a, team_b"""

HOME_COURT_ADVANTAGE_SQL = VALID_EVENTS_CTE + f""",
f AS (SELECT * FROM ({_FINALS}) WHERE visitor_points IS NOT NULL AND home_points IS NOT NULL),
a AS (
  SELECT count(*) AS games, coalesce(sum((home_points > visitor_points)::BIGINT), 0)::BIGINT AS home_wins,
    coalesce(sum((home_points < visitor_points)::BIGINT), 0)::BIGINT AS visitor_wins,
    coalesce(sum((home_points = visitor_points)::BIGINT), 0)::BIGINT AS level,
    avg((home_points - visitor_points)::DOUBLE) AS avg_home_margin
  FROM f
)
SELECT games, home_wins, visitor_wins, level,
  CASE WHEN home_wins + visitor_wins > 0 THEN home_wins / (home_wins + visitor_wins) END AS home_win_share, avg_home_margin
FROM a"""

MARGIN_DISTRIBUTION_SQL = VALID_EVENTS_CTE + f""",
f AS (SELECT * FROM ({_FINALS}) WHERE visitor_points IS NOT NULL AND home_points IS NOT NULL),
ot AS (SELECT DISTINCT game_id FROM ev WHERE period > 4)
SELECT abs(home_points - visitor_points) AS abs_margin, ot.game_id IS NOT NULL AS overtime, count(*) AS games
FROM f LEFT JOIN ot USING (game_id) GROUP BY ALL"""


def _sql_side(prefix: str, c: str) -> str:
    quarters = ", ".join(f"max(CASE WHEN period = {q} THEN {c} END) AS {prefix}_q{q}" for q in (1, 2, 3, 4))
    return (
        f"{quarters}, "
        f"CASE WHEN bool_or(period > 4 AND {c} IS NULL) THEN NULL ELSE coalesce(sum(CASE WHEN period > 4 THEN {c} END), 0) END::INTEGER AS {prefix}_ot, "
        f"CASE WHEN bool_or({c} IS NULL) THEN NULL ELSE sum({c}) END::INTEGER AS {prefix}_total"
    )


LINE_SCORE_PIVOT_SQL = VALID_EVENTS_CTE + f"""
SELECT game_id, {_sql_side("v", "visitor_points")}, {_sql_side("h", "home_points")},
  sum((period > 4)::INTEGER)::INTEGER AS overtimes
FROM ({games.sql_period_points("ev")}) GROUP BY game_id"""

TEAM_QUARTER_AVERAGES_SQL = FEED_LOG_CTE + f"""
SELECT team, period, count(points) AS games, sum(points)::BIGINT AS total, sum(points) / count(points) AS avg_points
FROM ({games.sql_team_period_points("feed_log")}) GROUP BY team, period"""
