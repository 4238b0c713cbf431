"""Per-game tables shared by the analyses.

Every function takes an event DataFrame with the 27 event columns: either the
valid rows of the loaded event table (``events.valid_events``) or the current
feed log (``sources.feed.current_log``). All of them reduce raw events to one
row per game, or per game and period, with two-phase aggregates, so the later
windows and joins work on a few rows per game rather than on raw events.
Tables keyed by game_id come out hash-partitioned by game_id, so joining two
of them needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.functions import has_pts, present, score_parts, signed_int
from courtlog.plans.events import VALID_EVENTS_CTE
from courtlog.sources.feed import FEED_LOG_CTE
from courtlog.operators import (
    earliest_per_key,
    latest_per_key,
    running_to_increment,
    unpivot_sides,
)

TEAM = "player1_team_nickname"


def game_teams(events: DataFrame) -> DataFrame:
    """Home and visitor team of each game with a scoring play.

    home_team is the greatest team name among the game's events whose home
    text holds the scoring marker, visitor_team likewise on the visitor text;
    NULL when a side never scored.
    """
    home_pts = has_pts("homedescription")
    visitor_pts = has_pts("visitordescription")
    return (
        events.where(home_pts | visitor_pts)
        .groupBy("game_id")
        .agg(
            F.max(F.when(home_pts, F.col(TEAM))).alias("home_team"),
            F.max(F.when(visitor_pts, F.col(TEAM))).alias("visitor_team"),
        )
    )


def final_scores(events: DataFrame) -> DataFrame:
    """Each game's last non-empty score by (period, eventnum, eventid), parsed."""
    last = latest_per_key(
        events.where(present("score")),
        ["game_id"],
        ["period", "eventnum", "eventid", "score"],
        ["score"],
    )
    visitor, home = score_parts("score")
    return last.select("game_id", visitor.alias("visitor_points"), home.alias("home_points"))


def game_final_scores(events: DataFrame, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Teams of each game with final points; NULL points when no usable score.

    The teams and the last score come from one aggregate per game; ``extra``
    adds more per-game aggregates to that pass (kept in the output).
    """
    home_pts = has_pts("homedescription")
    visitor_pts = has_pts("visitordescription")
    has_score = present("score")
    extra = extra or {}
    source = events if extra else events.where(home_pts | visitor_pts | has_score)
    per_game = (
        source.groupBy("game_id")
        .agg(
            F.max((home_pts | visitor_pts).cast("int")).alias("_scored"),
            F.max(F.when(home_pts, F.col(TEAM))).alias("home_team"),
            F.max(F.when(visitor_pts, F.col(TEAM))).alias("visitor_team"),
            F.max(F.when(has_score, F.struct("period", "eventnum", "eventid", "score"))).alias("_last"),
            *[agg.alias(name) for name, agg in extra.items()],
        )
        .where(F.col("_scored") == 1)
    )
    visitor, home = score_parts(F.col("_last.score"))
    return per_game.select(
        "game_id", "visitor_team", visitor.alias("visitor_points"), "home_team", home.alias("home_points"), *extra
    )


def last_score_per_period(events: DataFrame) -> DataFrame:
    """Score at the last scored event of each (game, period), whatever the clock."""
    last = latest_per_key(
        events.where(present("score") & F.col("period").isNotNull()),
        ["game_id", "period"],
        ["eventnum", "eventid", "score"],
        ["score"],
    )
    visitor, home = score_parts("score")
    return last.select("game_id", "period", visitor.alias("visitor_score"), home.alias("home_score"))


def period_points_per_game(events: DataFrame) -> DataFrame:
    """Points of each side in each period, from running scores turned into increments.

    A period missing from a game is skipped, so the next period present
    absorbs its points; per game the increments add up to the last score.
    """
    last = last_score_per_period(events)
    return running_to_increment(
        last,
        ["game_id"],
        ["period"],
        {"visitor_score": "visitor_points", "home_score": "home_points"},
    ).select("game_id", "period", "visitor_points", "home_points")


def period_end_deltas(events: DataFrame, max_period: int = 4) -> DataFrame:
    """Points per side in quarters 1-4, from the scores shown at the 0:00 clock."""
    ends = latest_per_key(
        events.where(
            (F.col("pctimestring") == "0:00")
            & F.col("period").between(1, max_period)
            & F.col("score").isNotNull()
        ),
        ["game_id", "period"],
        ["eventid", "eventnum", "score"],
        ["score"],
    )
    visitor, home = score_parts("score")
    parsed = ends.select("game_id", "period", visitor.alias("_v"), home.alias("_h"))
    return running_to_increment(
        parsed, ["game_id"], ["period"], {"_v": "visitor_points", "_h": "home_points"}
    ).select("game_id", "period", "visitor_points", "home_points")


def team_period_points(events: DataFrame, max_period: int = 4) -> DataFrame:
    """One row per (game, quarter, team) with that team's quarter points.

    Quarter points are those of ``period_end_deltas``; teams those of
    ``game_teams``. Rows whose team is unknown are left out; NULL points are
    kept. Both come from one aggregate per game -- the teams and the last
    0:00 score of each quarter -- so the event log is read once; the
    quarters are then differenced within the row.
    """
    home_pts = has_pts("homedescription")
    visitor_pts = has_pts("visitordescription")
    v, h = score_parts("score")
    is_end = (
        (F.col("pctimestring") == "0:00")
        & F.col("period").between(1, max_period)
        & F.col("score").isNotNull()
    )
    order = F.struct("eventid", "eventnum", "score")
    ends = [
        F.max_by(F.struct(v.alias("v"), h.alias("h")), F.when(is_end & (F.col("period") == q), order)).alias(f"_e{q}")
        for q in range(1, max_period + 1)
    ]
    per_game = (
        events.where(home_pts | visitor_pts | is_end)
        .groupBy("game_id")
        .agg(
            F.max((home_pts | visitor_pts).cast("int")).alias("_scored"),
            F.max(F.when(home_pts, F.col(TEAM))).alias("home_team"),
            F.max(F.when(visitor_pts, F.col(TEAM))).alias("visitor_team"),
            *ends,
        )
        .where(F.col("_scored") == 1)
    )
    rows = []
    zero = F.struct(F.lit(0).alias("v"), F.lit(0).alias("h"))
    for q in range(1, max_period + 1):
        end = F.col(f"_e{q}")
        prev = F.coalesce(*[F.col(f"_e{p}") for p in range(q - 1, 0, -1)], zero) if q > 1 else zero
        for team, side in (("visitor_team", "v"), ("home_team", "h")):
            rows.append(
                F.when(
                    end.isNotNull(),
                    F.struct(
                        F.lit(q).alias("period"),
                        F.col(team).alias("team"),
                        (end[side] - prev[side]).alias("points"),
                    ),
                )
            )
    exploded = per_game.select("game_id", F.explode(F.array(*rows)).alias("_r")).where(F.col("_r").isNotNull())
    return exploded.select("game_id", "_r.period", "_r.team", "_r.points").where(F.col("team").isNotNull())


def first_opposing_pair(events: DataFrame) -> DataFrame:
    """First pair of different teams seen as first and second player on one event."""
    t1, t2 = F.col("player1_team_nickname"), F.col("player2_team_nickname")
    candidates = events.where(t1.isNotNull() & t2.isNotNull() & (t1 != t2)).select(
        "game_id", "eventid", "eventnum", t1.alias("team1"), t2.alias("team2")
    )
    return earliest_per_key(
        candidates, ["game_id"], ["eventid", "eventnum", "team1", "team2"], ["team1", "team2"]
    )


def game_matchups(events: DataFrame) -> DataFrame:
    """Visitor and home team of each game where both sides scored.

    Each side's team is the acting team on that side's first scoring play
    (smallest eventid, then eventnum). One aggregate computes both sides.
    """
    visitor_pts = has_pts("visitordescription")
    home_pts = has_pts("homedescription")
    order = F.struct("eventid", "eventnum")
    picked = (
        events.where(visitor_pts | home_pts)
        .groupBy("game_id")
        .agg(
            F.min_by(F.struct(F.col(TEAM).alias("t")), F.when(visitor_pts, order)).alias("_v"),
            F.min_by(F.struct(F.col(TEAM).alias("t")), F.when(home_pts, order)).alias("_h"),
        )
    )
    return picked.where(F.col("_v").isNotNull() & F.col("_h").isNotNull()).select(
        "game_id", F.col("_v.t").alias("visitor_team"), F.col("_h.t").alias("home_team")
    )


def last_margin_per_game(events: DataFrame) -> DataFrame:
    """The last whole-number score margin of each game (visitor minus home)."""
    margins = events.select("game_id", "eventid", "eventnum", signed_int("scoremargin").alias("margin"))
    return latest_per_key(
        margins.where(F.col("margin").isNotNull()),
        ["game_id"],
        ["eventid", "eventnum", "margin"],
        ["margin"],
    )


def game_outcomes(
    events: DataFrame, extra: dict[str, F.Column] | None = None, text_order: bool = False
) -> DataFrame:
    """Each decided game's teams, final margin, loser and winner.

    Negative margin: the visitor lost; positive: the home team lost; zero
    leaves both NULL. The first scoring play of each side and the last
    whole-number margin come from one aggregate per game, so the log is
    read once; ``extra`` adds more per-game aggregates to that same pass
    (their columns are kept in the output). ``text_order`` compares eventid
    as text ("99" after "100"), as a reader that never typed the column
    would.
    """
    visitor_pts = has_pts("visitordescription")
    home_pts = has_pts("homedescription")
    margin = signed_int("scoremargin")
    eventid = F.col("eventid").cast("string") if text_order else F.col("eventid")
    first = F.struct(eventid.alias("eventid"), F.col("eventnum"))
    extra = extra or {}
    source = events if extra else events.where(visitor_pts | home_pts | margin.isNotNull())
    picked = (
        source.groupBy("game_id")
        .agg(
            F.min_by(F.struct(F.col(TEAM).alias("t")), F.when(visitor_pts, first)).alias("_v"),
            F.min_by(F.struct(F.col(TEAM).alias("t")), F.when(home_pts, first)).alias("_h"),
            F.max_by(margin, F.when(margin.isNotNull(), F.struct(eventid.alias("eventid"), F.col("eventnum"), margin))).alias("margin"),
            *[agg.alias(name) for name, agg in extra.items()],
        )
        .where(F.col("_v").isNotNull() & F.col("_h").isNotNull() & F.col("margin").isNotNull())
    )
    m = F.col("margin")
    return picked.select(
        *extra,
        "game_id",
        F.col("_v.t").alias("visitor_team"),
        F.col("_h.t").alias("home_team"),
        "margin",
        F.when(m < 0, F.col("_v.t")).when(m > 0, F.col("_h.t")).alias("loser"),
        F.when(m < 0, F.col("_h.t")).when(m > 0, F.col("_v.t")).alias("winner"),
    )


# --- SQL statements of the same results, for DuckDB ---------------------------------


SQL_HAS_PTS = "coalesce(contains({c}, 'PTS'), false)"


def sql_score_part(score: str, i: int) -> str:
    part = f"string_split(replace({score}, ' ', ''), '-')[{i}]"
    return f"CASE WHEN regexp_full_match({part}, '[0-9]+') THEN TRY_CAST({part} AS INTEGER) END"


def sql_game_teams(src: str) -> str:
    home = SQL_HAS_PTS.format(c="homedescription")
    visitor = SQL_HAS_PTS.format(c="visitordescription")
    return f"""SELECT game_id,
    max(CASE WHEN {home} THEN player1_team_nickname END) AS home_team,
    max(CASE WHEN {visitor} THEN player1_team_nickname END) AS visitor_team
  FROM {src} WHERE {home} OR {visitor} GROUP BY game_id"""


def sql_final_scores(src: str) -> str:
    return f"""SELECT game_id, {sql_score_part('score', 1)} AS visitor_points, {sql_score_part('score', 2)} AS home_points
  FROM {src} WHERE score IS NOT NULL AND score <> ''
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY period DESC, eventnum DESC, eventid DESC, score DESC) = 1"""


def sql_game_final_scores(src: str) -> str:
    return f"""SELECT t.game_id, t.visitor_team, f.visitor_points, t.home_team, f.home_points
  FROM ({sql_game_teams(src)}) t LEFT JOIN ({sql_final_scores(src)}) f USING (game_id)"""


def sql_last_score_per_period(src: str) -> str:
    return f"""SELECT game_id, period, {sql_score_part('score', 1)} AS visitor_score, {sql_score_part('score', 2)} AS home_score
  FROM {src} WHERE score IS NOT NULL AND score <> '' AND period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, period ORDER BY eventnum DESC, eventid DESC, score DESC) = 1"""


def sql_period_points(src: str) -> str:
    # lag's default applies only when there is no previous row.
    return f"""SELECT game_id, period,
    (visitor_score - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(visitor_score) OVER w END)::INTEGER AS visitor_points,
    (home_score - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(home_score) OVER w END)::INTEGER AS home_points
  FROM ({sql_last_score_per_period(src)})
  WINDOW w AS (PARTITION BY game_id ORDER BY period)"""


def sql_period_end_deltas(src: str) -> str:
    return f"""SELECT game_id, period,
    (v - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(v) OVER w END)::INTEGER AS visitor_points,
    (h - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(h) OVER w END)::INTEGER AS home_points
  FROM (
    SELECT game_id, period, {sql_score_part('score', 1)} AS v, {sql_score_part('score', 2)} AS h
    FROM {src} WHERE pctimestring = '0:00' AND period BETWEEN 1 AND 4 AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, period ORDER BY eventid DESC, eventnum DESC, score DESC) = 1)
  WINDOW w AS (PARTITION BY game_id ORDER BY period)"""


def sql_team_period_points(src: str) -> str:
    return f"""SELECT * FROM (
    SELECT d.game_id, d.period, t.visitor_team AS team, d.visitor_points AS points
    FROM ({sql_period_end_deltas(src)}) d JOIN ({sql_game_teams(src)}) t USING (game_id)
    UNION ALL
    SELECT d.game_id, d.period, t.home_team, d.home_points
    FROM ({sql_period_end_deltas(src)}) d JOIN ({sql_game_teams(src)}) t USING (game_id))
  WHERE team IS NOT NULL"""


def sql_game_matchups(src: str) -> str:
    v = SQL_HAS_PTS.format(c="visitordescription")
    h = SQL_HAS_PTS.format(c="homedescription")
    return f"""SELECT v.game_id, v.team AS visitor_team, h.team AS home_team
  FROM (SELECT game_id, player1_team_nickname AS team FROM {src} WHERE {v}
        QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY eventid, eventnum) = 1) v
  JOIN (SELECT game_id, player1_team_nickname AS team FROM {src} WHERE {h}
        QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY eventid, eventnum) = 1) h USING (game_id)"""


def sql_last_margin(src: str) -> str:
    return f"""SELECT game_id, CAST(scoremargin AS INTEGER) AS margin FROM {src}
  WHERE regexp_full_match(scoremargin, '-?[0-9]+') AND TRY_CAST(scoremargin AS INTEGER) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY eventid DESC, eventnum DESC, TRY_CAST(scoremargin AS INTEGER) DESC) = 1"""


def sql_game_outcomes(src: str) -> str:
    return f"""SELECT m.game_id, m.visitor_team, m.home_team, l.margin,
    CASE WHEN l.margin < 0 THEN m.visitor_team WHEN l.margin > 0 THEN m.home_team END AS loser,
    CASE WHEN l.margin < 0 THEN m.home_team WHEN l.margin > 0 THEN m.visitor_team END AS winner
  FROM ({sql_game_matchups(src)}) m JOIN ({sql_last_margin(src)}) l USING (game_id)"""


GAME_TEAMS_SQL = VALID_EVENTS_CTE + "\n" + sql_game_teams("ev")
GAME_FINAL_SCORES_SQL = VALID_EVENTS_CTE + "\n" + sql_game_final_scores("ev")
LAST_SCORE_PER_PERIOD_SQL = VALID_EVENTS_CTE + "\n" + sql_last_score_per_period("ev")
PERIOD_POINTS_PER_GAME_SQL = VALID_EVENTS_CTE + "\n" + sql_period_points("ev")
PERIOD_END_DELTAS_SQL = FEED_LOG_CTE + "\n" + sql_period_end_deltas("feed_log")
TEAM_PERIOD_POINTS_SQL = FEED_LOG_CTE + "\n" + sql_team_period_points("feed_log")
FIRST_OPPOSING_PAIR_SQL = FEED_LOG_CTE + """
SELECT game_id, player1_team_nickname AS team1, player2_team_nickname AS team2 FROM feed_log
WHERE player1_team_nickname IS NOT NULL AND player2_team_nickname IS NOT NULL AND player1_team_nickname <> player2_team_nickname
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY eventid, eventnum, team1, team2) = 1"""
GAME_MATCHUPS_SQL = FEED_LOG_CTE + "\n" + sql_game_matchups("feed_log")
LAST_MARGIN_PER_GAME_SQL = FEED_LOG_CTE + "\n" + sql_last_margin("feed_log")
GAME_OUTCOMES_SQL = FEED_LOG_CTE + "\n" + sql_game_outcomes("feed_log")
