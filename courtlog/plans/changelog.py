"""How each feed delivery changed the players' season totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlog.functions import scoring_event, strict_points
from courtlog.sources import feed


def _deliveries(lines: DataFrame) -> DataFrame:
    """Each file with its place in the order of arrival."""
    return lines.groupBy("source_file").agg(F.min("received_at").alias("arrived")) \
        .select("source_file", F.struct("arrived", "source_file").alias("delivery"))


def player_totals_changes(lines: DataFrame) -> DataFrame:
    """One row per delivery and player whose season games or points it changed.

    ``lines`` are raw feed lines; each ``source_file`` is a delivery, and a
    file sent twice changes nothing more. A player's points in a game are the
    running total on the last scoring play, read from the versions that had
    arrived by then, so a late correction can lower them. Returns
    source_file, player_id, games_change, points_change and total_points, the
    season's points after the delivery.

    Only games that a delivery touches are compared before and after it: the
    work follows the scoring plays times the deliveries of their own game.
    """
    version = F.struct("received_at", "source_file", "line_no")
    counts = scoring_event() & (F.col("player1_id") != 0)
    play = F.when(counts & strict_points().isNotNull(), F.struct("eventid", F.col("player1_id").alias("player_id"), strict_points().alias("points")))
    arrived = feed.accepted_events(lines).select("game_id", "eventnum", "source_file", F.struct(version.alias("version"), play.alias("play")).alias("state")) \
        .groupBy("game_id", "eventnum", "source_file").agg(F.max("state").alias("state")).join(_deliveries(lines), "source_file")
    event = Window.partitionBy("game_id", "eventnum").orderBy("delivery")
    # The version in force from a delivery until the event's next one.
    spans = arrived.select(
        "game_id", "eventnum", "delivery", F.lead("delivery").over(event).alias("until"),
        F.max("state").over(event.rowsBetween(Window.unboundedPreceding, 0))["play"].alias("play"))
    of_game = arrived.groupBy("game_id").agg(F.array_sort(F.collect_set("delivery")).alias("deliveries"))

    in_force = spans.where("play IS NOT NULL").join(of_game, "game_id").select(
        "game_id", "eventnum", "play", "delivery", "until", F.posexplode("deliveries").alias("step", "at")
    ).where("at >= delivery AND (until IS NULL OR at < until)")
    points = in_force.groupBy("game_id", F.col("play.player_id").alias("player_id"), "step") \
        .agg(F.max_by("play.points", F.struct("play.eventid", "eventnum")).alias("points"))
    by_player = points.groupBy("game_id", "player_id").agg(F.map_from_entries(F.array_agg(F.struct("step", "points"))).alias("points_at"))
    steps = by_player.join(of_game, "game_id").select("player_id", "points_at", F.posexplode("deliveries").alias("step", "delivery"))
    now, before = F.try_element_at("points_at", F.col("step")), F.try_element_at("points_at", F.col("step") - 1)
    changes = steps.select(
        "delivery", "player_id", (now.isNotNull().cast("long") - before.isNotNull().cast("long")).alias("games_change"),
        (F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))).cast("long").alias("points_change"),
    ).groupBy("delivery", "player_id").agg(F.sum("games_change").alias("games_change"), F.sum("points_change").alias("points_change")) \
        .where("games_change <> 0 OR points_change <> 0")
    so_far = Window.partitionBy("player_id").orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("delivery.source_file", "player_id", "games_change", "points_change", F.sum("points_change").over(so_far).alias("total_points"))


def season_totals(changes: DataFrame) -> DataFrame:
    """Each player's games and points, from the changes of all deliveries."""
    return changes.groupBy("player_id").agg(F.sum("games_change").alias("games"), F.sum("points_change").alias("points")).where("games > 0")
