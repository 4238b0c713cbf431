"""Baskets that followed a steal or a team's rebound of its own miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlog.plans.flow import SCORE_ORDER, acting_side


def basket_build_ups(events: DataFrame) -> DataFrame:
    """One row per basket and pattern: ``second_chance`` and ``steal``, from the play where it began.

    ``events`` holds each event once. Only plays with the ball count, by the
    rule that splits possessions. A basket's build-up is the unbroken run of its
    side's misses and rebounds just before it in the period. A miss there whose
    next play is a rebound makes a second chance. A steal is a turnover of
    the other side just before the build-up, credited to the basket's side.

    A build-up and the play after it share a chain number, so one sort by game
    and one aggregate find both patterns.
    """
    game = Window.partitionBy("game_id").orderBy(*SCORE_ORDER)
    same_event = game.rangeBetween(Window.currentRow, Window.currentRow)
    stolen = [F.max(F.coalesce(F.col(text).contains("STEAL"), F.lit(False))).over(same_event).alias(name)
              for text, name in (("visitordescription", "visitor_steal"), ("homedescription", "home_steal"))]
    own = F.when(F.col("side") == "visitor", F.col("visitordescription")).otherwise(F.col("homedescription"))
    plays = events.where("period IS NOT NULL").select(
        "game_id", *SCORE_ORDER, "visitordescription", "homedescription", acting_side().alias("side"), *stolen,
    ).where("side IS NOT NULL").withColumn("text", own)

    def says(marker: str) -> F.Column:
        return F.col("text").contains(marker)

    marked = plays.select(
        "game_id", *SCORE_ORDER, "side", "text", "visitor_steal", "home_steal",
        says("MISS").alias("miss"), says("REBOUND").alias("rebound"), says("Turnover").alias("turnover"),
        (says("PTS") & ~says("Free Throw")).alias("basket"),
        ((says("MISS") | says("REBOUND")) & ~says("PTS") & ~says("Turnover")).alias("building"),
    )
    ordered = Window.partitionBy("game_id").orderBy(*SCORE_ORDER, "side", "text")
    before = F.struct("period", "eventnum", "side", "miss", "turnover", "building", "visitor_steal", "home_steal")
    linked = marked.withColumn("before", F.lag(before).over(ordered))
    same_period = F.col("before.period") == F.col("period")
    goes_on = F.coalesce(same_period & F.col("before.building") & (F.col("before.side") == F.col("side")), F.lit(False))
    credited = F.when(F.col("side") == "visitor", F.col("before.visitor_steal")).otherwise(F.col("before.home_steal"))
    chained = linked.withColumn("goes_on", goes_on).select(
        "game_id", "side", "period",
        F.count_if(~F.col("goes_on")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("chain"),
        F.when(F.col("basket"), F.col("eventnum")).alias("basket_at"),
        F.when(F.col("goes_on") & F.col("building") & F.col("rebound") & F.col("before.miss"), F.col("before.eventnum")).alias("missed_at"),
        F.when(~F.col("goes_on") & same_period & (F.col("before.side") != F.col("side")) & F.col("before.turnover") & credited,
               F.col("before.eventnum")).alias("stolen_at"),
    )
    baskets = chained.groupBy("game_id", "chain", "side", "period").agg(
        F.max("basket_at").alias("end_eventnum"), F.min("missed_at").alias("missed_at"), F.max("stolen_at").alias("stolen_at"),
    ).where("end_eventnum IS NOT NULL")
    patterns = F.array(*[F.struct(F.lit(name).alias("pattern"), F.col(start).alias("start_eventnum"))
                         for name, start in (("second_chance", "missed_at"), ("steal", "stolen_at"))])
    return baskets.select("game_id", "side", "period", "end_eventnum", F.inline(patterns)).where("start_eventnum IS NOT NULL") \
        .select("game_id", "pattern", "side", "period", "start_eventnum", "end_eventnum")
