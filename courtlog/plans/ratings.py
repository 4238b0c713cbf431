"""Team strength from final results: least-squares ratings, random-walk scores, regression.

Spark reads every event, reduces it to final scores and sums the graph of who
played whom into a stored table of one row per pair of teams. A league of up to
``DRIVER_TEAMS`` teams is then solved at once on the driver. For more teams the
same system is solved on Spark, step by step over the stored pairs, and only
single numbers reach the driver.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlog.plans import games
from courtlog.session import checkpoint_dir

# Up to so many teams, the teams x teams system is solved on the driver.
DRIVER_TEAMS = 1000


def decided_games(events: DataFrame, drop_draws: bool = False) -> DataFrame:
    """Final scores with both teams and points known and two different teams."""
    finals = games.game_final_scores(events).where(
        F.col("visitor_team").isNotNull()
        & F.col("home_team").isNotNull()
        & F.col("visitor_points").isNotNull()
        & F.col("home_points").isNotNull()
        & (F.col("visitor_team") != F.col("home_team"))
    )
    if drop_draws:
        finals = finals.where(F.col("visitor_points") != F.col("home_points"))
    return finals


def _stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written to a table of its own and read back, so that later steps don't repeat its work."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/courtlog-ratings-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def massey_team_ratings(spark: SparkSession, events: DataFrame, driver_teams: int = DRIVER_TEAMS) -> DataFrame:
    """Ratings r minimising sum over games of (r[home] - r[visitor] - home margin)^2.

    Each connected group of teams has ratings summing to 0, which makes the
    minimiser unique. Spark sums the normal equations per (team, team) and
    per team. Returns team, rating and games.
    """
    finals = decided_games(events)
    margin = (F.col("home_points") - F.col("visitor_points")).cast("double")
    # Each game adds +1 on both diagonal cells and -1 on the two off-diagonal
    # cells of the normal matrix, and +/- margin to the right-hand side.
    cells = _stored(spark, finals.select(
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("a"), F.col("home_team").alias("b"), F.lit(1.0).alias("m"), margin.alias("y")),
                F.struct(F.col("visitor_team").alias("a"), F.col("visitor_team").alias("b"), F.lit(1.0).alias("m"), (-margin).alias("y")),
                F.struct(F.col("home_team").alias("a"), F.col("visitor_team").alias("b"), F.lit(-1.0).alias("m"), F.lit(0.0).alias("y")),
                F.struct(F.col("visitor_team").alias("a"), F.col("home_team").alias("b"), F.lit(-1.0).alias("m"), F.lit(0.0).alias("y")),
            )
        )
    ).groupBy("a", "b").agg(F.sum("m").alias("m"), F.sum("y").alias("y")))
    teams = cells.where("a = b").select(F.col("a").alias("team"), F.col("m").cast("long").alias("games"), "y")  # a row per team
    solve = _ratings_on_driver if teams.count() <= driver_teams else _ratings_on_spark
    return solve(spark, cells, teams).join(teams, "team").select("team", "rating", "games")


def _ratings_on_driver(spark: SparkSession, cells: DataFrame, teams: DataFrame) -> DataFrame:
    rows = cells.collect()  # at most the square of ``driver_teams``
    names = sorted({r["a"] for r in rows})
    index = {t: i for i, t in enumerate(names)}
    m, y = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in rows:
        m[index[r["a"]], index[r["b"]]] += r["m"]
        y[index[r["a"]]] += r["y"]
    # The shortest of all minimisers is the one whose groups sum to 0.
    ratings = np.linalg.lstsq(m, y, rcond=None)[0] if names else y
    return spark.createDataFrame([(t, float(ratings[i])) for t, i in index.items()], "team string, rating double")


def _ratings_on_spark(spark: SparkSession, cells: DataFrame, teams: DataFrame, tol: float = 1e-11) -> DataFrame:
    """Conjugate gradients on the normal equations: one join with the pairs of teams per step.

    Starting from 0, every step keeps each connected group's sum at 0.
    """
    state = teams.select("team", F.lit(0.0).alias("rating"), F.col("y").alias("rest"), F.col("y").alias("way"))
    left = first = state.agg(F.sum(F.col("rest") * F.col("rest"))).first()[0]
    while left > tol * tol * first:
        moved = cells.join(state.select(F.col("team").alias("b"), "way"), "b").groupBy(F.col("a").alias("team")).agg(F.sum(F.col("m") * F.col("way")).alias("pull"))
        step = _stored(spark, state.join(moved, "team"))
        length = left / step.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        state = step.select("team", (F.col("rating") + length * F.col("way")).alias("rating"), (F.col("rest") - length * F.col("pull")).alias("rest"), "way")
        before, left = left, state.agg(F.sum(F.col("rest") * F.col("rest"))).first()[0]
        state = state.withColumn("way", F.col("rest") + left / before * F.col("way"))
    return state.select("team", "rating")


def team_strength_pagerank(
    spark: SparkSession, events: DataFrame, damping: float = 0.85, tol: float = 1e-12, driver_teams: int = DRIVER_TEAMS
) -> DataFrame:
    """Random-walk score over the graph of who beat whom (loser -> winner edges).

    A team with no losses jumps to a uniformly random team. Each step of the
    walk shrinks the distance to the stationary scores by ``damping``, so it
    always ends; it stops when a step changes them by less than ``tol`` in all.
    """
    finals = decided_games(events, drop_draws=True)
    home_won = F.col("home_points") > F.col("visitor_points")
    edges = _stored(spark, finals.select(
        F.when(home_won, F.col("visitor_team")).otherwise(F.col("home_team")).alias("loser"),
        F.when(home_won, F.col("home_team")).otherwise(F.col("visitor_team")).alias("winner"),
    ).groupBy("loser", "winner").agg(F.count(F.lit(1)).cast("double").alias("w")))
    losses = edges.select(F.inline(F.array(F.struct(F.col("loser").alias("team"), F.col("w")), F.struct(F.col("winner").alias("team"), F.lit(0.0).alias("w"))))) \
        .groupBy("team").agg(F.sum("w").alias("losses"))
    n = losses.count()
    if n <= driver_teams:
        return _walk_on_driver(spark, edges, damping, tol)
    return _walk_on_spark(spark, edges, _stored(spark, losses), n, damping, tol)


def _walk_on_driver(spark: SparkSession, edges: DataFrame, damping: float, tol: float) -> DataFrame:
    rows = edges.collect()  # at most the square of ``driver_teams``
    teams = sorted({r["loser"] for r in rows} | {r["winner"] for r in rows})
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    out = np.zeros((n, n))
    for r in rows:
        out[index[r["loser"]], index[r["winner"]]] += r["w"]
    totals = out.sum(axis=1)
    trans = np.where(totals[:, None] > 0, out / np.where(totals[:, None] > 0, totals[:, None], 1.0), 1.0 / max(n, 1))
    s, change = np.full(n, 1.0 / max(n, 1)), tol
    while n and change >= tol:
        moved = damping * (s @ trans) + (1.0 - damping) / n
        moved /= moved.sum()
        s, change = moved, np.abs(moved - s).sum()
    schema = T.StructType([T.StructField("team", T.StringType()), T.StructField("score", T.DoubleType())])
    return spark.createDataFrame([(t, float(s[index[t]])) for t in teams], schema)


def _walk_on_spark(spark: SparkSession, edges: DataFrame, losses: DataFrame, n: int, damping: float, tol: float) -> DataFrame:
    def total(value: Column) -> float:
        return scores.agg(F.coalesce(F.sum(value), F.lit(0.0))).first()[0]

    scores, change = losses.withColumn("score", F.lit(1.0 / n)), tol
    while change >= tol:
        spread = total(F.when(F.col("losses") == 0, F.col("score"))) / n
        followed = edges.join(scores.where("losses > 0").select(F.col("team").alias("loser"), (F.col("score") / F.col("losses")).alias("each")), "loser") \
            .groupBy(F.col("winner").alias("team")).agg(F.sum(F.col("w") * F.col("each")).alias("gained"))
        moved = damping * (F.coalesce("gained", F.lit(0.0)) + spread) + (1.0 - damping) / n
        scores = _stored(spark, scores.select("team", "losses", F.col("score").alias("before")).join(followed, "team", "left").select("team", "losses", "before", moved.alias("score")))
        change = total(F.abs(F.col("score") - F.col("before")))
    return scores.select("team", "score")


def final_margin_regression(events: DataFrame) -> DataFrame:
    """Ordinary least squares of the final margin on the halftime margin, over games.

    x is visitor minus home after period 2, y the same on the game's last
    period row. One pass of sums; exactly one row.
    """
    last = games.last_score_per_period(events).where(
        F.col("visitor_score").isNotNull() & F.col("home_score").isNotNull()
    )
    diff = (F.col("visitor_score") - F.col("home_score")).cast("long")
    per_game = last.groupBy("game_id").agg(
        F.max(F.when(F.col("period") == 2, diff)).alias("x"),
        F.max_by(diff, F.col("period")).alias("y"),
        F.max((F.col("period") == 2).cast("int")).alias("_has_half"),
    ).where(F.col("_has_half") == 1)
    sums = per_game.agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    n = F.col("games").cast("double")
    sxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    sxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    syy = F.col("syy") - F.col("sy") * F.col("sy") / n
    slope = F.when(sxx > 0, sxy / sxx)
    intercept = F.when(sxx > 0, (F.col("sy") - slope * F.col("sx")) / n)
    ss_res = syy - slope * sxy
    r2 = F.when((sxx > 0) & (syy > 0), 1.0 - ss_res / syy)
    return sums.select("games", intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))
