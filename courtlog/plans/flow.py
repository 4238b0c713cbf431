"""How a game unfolded: leads, lead changes, scoring runs, comebacks, possessions.

These questions follow the running score through a game, so they use windows
partitioned by game_id and ordered by (period, eventnum, eventid). A window
partition holds one game's scored rows -- a few hundred at most -- so the
plans scale with the number of games, never with one hot team or player.
Where an answer is a pure extremum (largest lead, largest deficit) it is an
aggregate, not a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlog.functions import present, score_parts
from courtlog.plans import games
from courtlog.sources.feed import FEED_LOG_CTE

SCORE_ORDER = ("period", "eventnum", "eventid")


def scored_rows(events: DataFrame, *more: Column) -> DataFrame:
    """Events whose score parses into two integers, with visitor (v) and home (h) points and any further columns."""
    v, h = score_parts("score")
    return (
        events.select("game_id", "period", "eventnum", "eventid", "score", v.alias("v"), h.alias("h"), *more)
        .where(F.col("v").isNotNull() & F.col("h").isNotNull())
    )


def _game_order() -> Window:
    return Window.partitionBy("game_id").orderBy(*SCORE_ORDER, "score")


def lead_changes(events: DataFrame) -> DataFrame:
    """Lead changes and ties per game, from the running score after each scoring play."""
    w = _game_order()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = scored_rows(events).withColumn(
        "leader",
        F.when(F.col("v") > F.col("h"), "visitor").when(F.col("h") > F.col("v"), "home"),
    )
    marked = rows.select(
        "game_id",
        F.coalesce(
            F.col("leader").isNotNull()
            & (F.last("leader", ignorenulls=True).over(before) != F.col("leader")),
            F.lit(False),
        ).alias("_change"),
        F.coalesce(
            (F.col("v") == F.col("h")) & (F.lag(F.col("v") - F.col("h")).over(w) != 0),
            F.lit(False),
        ).alias("_tie"),
    )
    return marked.groupBy("game_id").agg(
        F.sum(F.col("_change").cast("long")).alias("lead_changes"),
        F.sum(F.col("_tie").cast("long")).alias("ties"),
    )


def _side_rows(rows: DataFrame) -> DataFrame:
    """One row per (scored row, side) with that side's lead."""
    return rows.select(
        "game_id",
        *SCORE_ORDER,
        F.inline(
            F.array(
                F.struct(F.lit("visitor").alias("side"), (F.col("v") - F.col("h")).alias("lead")),
                F.struct(F.lit("home").alias("side"), (F.col("h") - F.col("v")).alias("lead")),
            )
        ),
    )


def largest_lead(events: DataFrame) -> DataFrame:
    """Largest lead of each side in each game, and where it was first reached.

    One aggregate: the row maximising (lead, -period, -eventnum, -eventid)
    is the earliest row with the largest lead.
    """
    sides = _side_rows(scored_rows(events))
    best = F.max_by(
        F.struct("period", "eventnum"),
        F.struct(F.col("lead"), -F.col("period"), -F.col("eventnum"), -F.col("eventid")),
    )
    agg = sides.groupBy("game_id", "side").agg(F.max("lead").alias("_max"), best.alias("_at"))
    ahead = F.col("_max") > 0
    return agg.select(
        "game_id",
        "side",
        F.greatest(F.col("_max"), F.lit(0)).alias("largest_lead"),
        F.when(ahead, F.col("_at.period")).alias("period"),
        F.when(ahead, F.col("_at.eventnum")).alias("eventnum"),
    )


def scoring_runs(events: DataFrame, run_of: int = 10) -> DataFrame:
    """Longest unanswered run of each side per game, and how many runs reached ``run_of``.

    A row's increment per side is its score minus the previous row's (0
    before the first). Rows where only one side rose extend that side's run;
    rows without a change do not break it; any other row, such as one where
    both rose or a correction lowered a score, ends both.
    """
    w = _game_order()
    rows = scored_rows(events)
    inc = rows.select(
        "game_id",
        *SCORE_ORDER,
        "score",
        (F.col("v") - F.lag("v", 1, 0).over(w)).alias("dv"),
        (F.col("h") - F.lag("h", 1, 0).over(w)).alias("dh"),
    )
    typed = inc.withColumn(
        "kind",
        F.when((F.col("dv") > 0) & (F.col("dh") == 0), "visitor")
        .when((F.col("dh") > 0) & (F.col("dv") == 0), "home")
        .when((F.col("dv") != 0) | (F.col("dh") != 0), "neither"),
    )
    # Rows without a change do not break a run: a run starts where the
    # kind differs from the last non-NULL kind before it.
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    starts = typed.withColumn(
        "_new",
        (
            F.col("kind").isNotNull()
            & F.coalesce(F.last("kind", ignorenulls=True).over(before) != F.col("kind"), F.lit(True))
        ).cast("int"),
    )
    # Everything below groups by keys that start with game_id, so it reuses
    # the window's partitioning: no further shuffle, and no second read of
    # the log to list the games.
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "game_id", "_run", "kind"
    ).agg(F.sum(F.when(F.col("kind") == "visitor", F.col("dv")).otherwise(F.col("dh"))).alias("pts"))
    per_game = runs.groupBy("game_id").agg(
        *[
            agg
            for side in ("visitor", "home")
            for agg in (
                F.max(F.when(F.col("kind") == side, F.col("pts"))).alias(f"_{side}_long"),
                F.sum(((F.col("kind") == side) & (F.col("pts") >= run_of)).cast("long")).alias(f"_{side}_runs"),
            )
        ]
    )
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            F.coalesce(F.col(f"_{side}_long"), F.lit(0)).cast("int").alias("longest_run"),
            F.coalesce(F.col(f"_{side}_runs"), F.lit(0)).alias("runs_of_10"),
        )
        for side in ("visitor", "home")
    ]
    return per_game.select("game_id", F.inline(F.array(*sides)))


def comeback_wins(events: DataFrame, deficit: int = 15) -> DataFrame:
    """Games won by a side that trailed by ``deficit`` points or more at some moment.

    The largest deficit of each side is one more column of the per-game
    outcome aggregate, so the log is read once.
    """
    v, h = score_parts("score")
    scored = v.isNotNull() & h.isNotNull()
    outcomes = games.game_outcomes(
        events,
        extra={
            "_v_behind": F.max(F.when(scored, h - v)),
            "_h_behind": F.max(F.when(scored, v - h)),
        },
    ).where(F.col("winner").isNotNull())
    visitor_won = F.col("margin") > 0
    behind = F.when(visitor_won, F.col("_v_behind")).otherwise(F.col("_h_behind"))
    return outcomes.where(behind >= deficit).select(
        "game_id",
        "winner",
        F.when(visitor_won, "visitor").otherwise("home").alias("winner_side"),
        behind.cast("int").alias("max_deficit"),
        F.abs(F.col("margin")).cast("int").alias("final_margin"),
    )


# Plays made by the side without the ball; they do not start a possession.
DEFENSIVE_MARKERS = ("BLOCK", "STEAL", "P.FOUL", "S.FOUL", "Foul", "SUB:", "Timeout", "Jump Ball")


def acting_side() -> Column:
    """The side whose play with the ball an event is; NULL for dead-ball events and those of both sides."""
    def with_ball(text: str) -> Column:
        defensive = F.lit(False)
        for marker in DEFENSIVE_MARKERS:
            defensive = defensive | F.col(text).contains(marker)
        return F.coalesce(present(text) & ~defensive, F.lit(False))

    home, visitor = with_ball("homedescription"), with_ball("visitordescription")
    return F.when(visitor & ~home, "visitor").when(home & ~visitor, "home")


def possession_segmentation(events: DataFrame) -> DataFrame:
    """Split each game into team possessions.

    A possession is a maximal run of the game's plays (in period, eventnum,
    eventid order) whose offensive side is the same, within one period. The
    offensive side of a play is the one side whose own text is not defensive
    (blocks, steals, fouls, substitutions, timeouts, jump balls), so a stolen
    ball belongs to the team that lost it; other plays inherit the side before
    them. Points are the offensive side's score increase over the possession.

    Output: game_id, period, possession (1, 2, ... per game), team, side,
    start_eventnum, end_eventnum, plays, points.
    """
    v, h = score_parts("score")
    # Of rows of one event, those without a score come first, so that their order is always the same.
    order = (*SCORE_ORDER, "score")
    w = Window.partitionBy("game_id").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    plays = events.where(F.col("period").isNotNull()).select(
        "game_id",
        *order,
        F.col("player1_team_nickname").alias("_team"),
        acting_side().alias("_acting"),
        F.contains(F.concat_ws(" ", "homedescription", "visitordescription"), F.lit("Free Throw")).alias("_free"),
        v.alias("_v"),
        h.alias("_h"),
    )
    filled = plays.select(
        "game_id",
        *order,
        F.when(F.col("_acting").isNotNull(), F.col("_team")).alias("_team"),
        "_free",
        F.last("_acting", ignorenulls=True).over(upto).alias("side"),
        F.coalesce(F.last("_v", ignorenulls=True).over(upto), F.lit(0)).alias("_vs"),
        F.coalesce(F.last("_h", ignorenulls=True).over(upto), F.lit(0)).alias("_hs"),
    ).where(F.col("side").isNotNull())
    pw = Window.partitionBy("game_id").orderBy(*order)
    gained = filled.select(
        "*",
        (F.col("_vs") - F.lag("_vs", 1, 0).over(pw)).alias("_dv"),
        (F.col("_hs") - F.lag("_hs", 1, 0).over(pw)).alias("_dh"),
    ).withColumn("_scored", F.when(F.col("side") == "visitor", F.col("_dv")).otherwise(F.col("_dh")) > 0)
    boundary = F.coalesce(
        (F.lag("side").over(pw) != F.col("side")) | (F.lag("period").over(pw) != F.col("period"))
        | (F.lag("_scored").over(pw) & ~F.col("_free")),
        F.lit(True),
    )
    # Both sides' teams over the whole game, so that its rows keep their order and are sorted once.
    home, visitor = (F.mode(F.when(F.col("side") == side, F.col("_team"))).over(Window.partitionBy("game_id")) for side in ("home", "visitor"))
    side_team = F.when(F.col("side") == "home", home).otherwise(visitor)
    stepped = gained.select("*", boundary.cast("int").alias("_new"), side_team.alias("_side_team")).withColumn("possession", F.sum("_new").over(pw.rowsBetween(Window.unboundedPreceding, 0)))
    return stepped.groupBy("game_id", "possession").agg(
        F.first("period").alias("period"),
        F.first("side").alias("side"),
        F.first("_side_team").alias("team"),
        F.min("eventnum").alias("start_eventnum"),
        F.max("eventnum").alias("end_eventnum"),
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.when(F.col("side") == "visitor", F.col("_dv")).otherwise(F.col("_dh"))).alias("points"),
    ).select(
        "game_id", "period", "possession", "team", "side", "start_eventnum", "end_eventnum", "plays", "points"
    )


# --- SQL statements of the same results, for DuckDB ---------------------------------

_SCORED_ROWS = f"""SELECT game_id, period, eventnum, eventid, score,
    {games.sql_score_part('score', 1)} AS v, {games.sql_score_part('score', 2)} AS h
  FROM feed_log"""

_ORDERED = f"""SELECT * FROM ({_SCORED_ROWS}) WHERE v IS NOT NULL AND h IS NOT NULL"""

LEAD_CHANGES_SQL = FEED_LOG_CTE + f""",
r AS (SELECT *, CASE WHEN v > h THEN 'visitor' WHEN h > v THEN 'home' END AS leader FROM ({_ORDERED})),
m AS (
  SELECT game_id,
    coalesce(leader IS NOT NULL AND last_value(leader IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY period, eventnum, eventid, score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <> leader, false) AS change,
    coalesce(v = h AND lag(v - h) OVER (PARTITION BY game_id ORDER BY period, eventnum, eventid, score) <> 0, false) AS tie
  FROM r
)
SELECT game_id, sum(change::BIGINT)::BIGINT AS lead_changes, sum(tie::BIGINT)::BIGINT AS ties FROM m GROUP BY game_id"""

LARGEST_LEAD_SQL = FEED_LOG_CTE + f""",
s AS (
  SELECT game_id, period, eventnum, eventid, 'visitor' AS side, v - h AS lead FROM ({_ORDERED})
  UNION ALL SELECT game_id, period, eventnum, eventid, 'home', h - v FROM ({_ORDERED})
), best AS (
  SELECT game_id, side, lead, period, eventnum, max(lead) OVER (PARTITION BY game_id, side) AS mx FROM s
  QUALIFY row_number() OVER (PARTITION BY game_id, side ORDER BY lead DESC, period, eventnum, eventid) = 1
)
SELECT game_id, side, greatest(mx, 0) AS largest_lead,
  CASE WHEN mx > 0 THEN period END AS period, CASE WHEN mx > 0 THEN eventnum END AS eventnum
FROM best"""

COMEBACK_WINS_SQL = FEED_LOG_CTE + f""",
t AS (SELECT game_id, max(h - v) AS v_behind, max(v - h) AS h_behind FROM ({_ORDERED}) GROUP BY game_id),
o AS (SELECT * FROM ({games.sql_game_outcomes("feed_log")}) WHERE winner IS NOT NULL),
j AS (SELECT o.*, CASE WHEN margin > 0 THEN v_behind ELSE h_behind END AS behind FROM o JOIN t USING (game_id))
SELECT game_id, winner, CASE WHEN margin > 0 THEN 'visitor' ELSE 'home' END AS winner_side,
  behind::INTEGER AS max_deficit, abs(margin)::INTEGER AS final_margin
FROM j WHERE behind >= 15"""

SCORING_RUNS_SQL = FEED_LOG_CTE + f""",
i AS (
  SELECT game_id, period, eventnum, eventid, score,
    v - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(v) OVER w END AS dv,
    h - CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(h) OVER w END AS dh
  FROM ({_ORDERED}) WINDOW w AS (PARTITION BY game_id ORDER BY period, eventnum, eventid, score)
), k AS (
  SELECT *, CASE WHEN dv > 0 AND dh = 0 THEN 'visitor' WHEN dh > 0 AND dv = 0 THEN 'home' WHEN dv <> 0 OR dh <> 0 THEN 'neither' END AS kind FROM i
), n AS (
  SELECT *, coalesce(lag(kind) OVER w <> kind, true)::INTEGER AS new_run FROM k WHERE kind IS NOT NULL
  WINDOW w AS (PARTITION BY game_id ORDER BY period, eventnum, eventid, score)
), r AS (
  SELECT *, sum(new_run) OVER (PARTITION BY game_id ORDER BY period, eventnum, eventid, score ROWS UNBOUNDED PRECEDING) AS run FROM n
), runs AS (
  SELECT game_id, run, kind AS side, sum(CASE WHEN kind = 'visitor' THEN dv ELSE dh END) AS pts
  FROM r WHERE kind <> 'neither' GROUP BY game_id, run, kind
), g AS (
  SELECT DISTINCT game_id, unnest(['visitor', 'home']) AS side FROM ({_ORDERED})
)
SELECT g.game_id, g.side, coalesce(max(pts), 0)::INTEGER AS longest_run, coalesce(sum((pts >= 10)::BIGINT), 0)::BIGINT AS runs_of_10
FROM g LEFT JOIN runs USING (game_id, side) GROUP BY g.game_id, g.side"""
