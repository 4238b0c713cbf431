"""Sketch-based and sampled answers for feeds too large to scan exactly.

* approx_distinct_players     -- HyperLogLog++ distinct ids per team and overall.
* approx_team_points_quantiles -- Greenwald-Khanna quantiles of points per game.
* approx_top_scorers          -- ten highest season totals by player id.
* approx_period_average_sample -- period averages from a hash sample of games.

The sketches are Spark's built-in mergeable aggregates, so they run as
partial aggregates on every partition and merge after the shuffle; their
memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.functions import present
from courtlog.plans import games, players, season


def approx_distinct_players(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct player ids per team nickname, plus a whole-log row with team NULL.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps each
    estimate well inside 5% of the exact count.
    """
    pairs = events.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.col(f"player{n}_team_nickname").alias("team"),
                        F.col(f"player{n}_id").alias("player_id"),
                    )
                    for n in (1, 2, 3)
                ]
            )
        )
    ).where(F.col("player_id").isNotNull() & (F.col("player_id") != 0) & present("team"))
    return (
        pairs.rollup("team")
        .agg(F.approx_count_distinct("player_id", rsd).alias("approx_players"))
        .select("team", F.col("approx_players").cast("long").alias("approx_players"))
    )


def approx_team_points_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per team: exact games, and approximate median and 90th percentile of points per game.

    With ``accuracy`` = 10000 the rank error is at most n / 10000, well within
    1% of the team's number of games.
    """
    sides = season.final_score_sides(events)
    return sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("games"),
        F.percentile_approx("points", 0.5, accuracy).alias("p50"),
        F.percentile_approx("points", 0.9, accuracy).alias("p90"),
    )


def approx_top_scorers(events: DataFrame, k: int = 10) -> DataFrame:
    """The k highest season point totals by player id.

    The per-player totals are exact: a sum per player id is a two-phase
    aggregate whose memory is one number per player, as cheap as a sketch.
    The top k is taken per partition and merged, never by a global sort.
    """
    totals = players.player_game_points(events).groupBy("player_id").agg(
        F.sum("points").alias("approx_total")
    )
    return totals.orderBy(F.col("approx_total").desc(), F.col("player_id").asc()).limit(k)


def approx_period_average_sample(events: DataFrame, percent: float = 10.0, seed: int = 42) -> DataFrame:
    """Average points per team per period, estimated from a sample of games.

    Games are sampled by a hash of game_id with the given seed, so a game is
    wholly in or out of the sample and the choice is repeatable. The sample
    filter runs before any shuffle, so only sampled games are reduced.
    Output per period: sampled_games, avg_points (mean over sampled games and
    both sides) and std_error of that mean.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("game_id")), F.lit(1_000_000))
    sampled = events.where(bucket < F.lit(int(percent * 10_000)))
    pts = games.period_points_per_game(sampled)
    sides = pts.select(
        "game_id",
        "period",
        F.explode(F.array("visitor_points", "home_points")).alias("points"),
    ).where(F.col("points").isNotNull())
    return sides.groupBy("period").agg(
        F.countDistinct("game_id").alias("sampled_games"),
        F.avg("points").alias("avg_points"),
        (F.stddev_samp("points") / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
    )
