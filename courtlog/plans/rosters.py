"""Who played: names that may be misspelt, and the number of different players over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.functions import valid_event

SLOTS = (1, 2, 3)
MOST_EDITS = 2
SKETCH_BITS = 14  # 2^14 registers: a standard error below 1%


def _named_players(events: DataFrame) -> DataFrame:
    """Distinct (name, game_id, player_id) over the three player slots; the id may be NULL."""
    slots = F.array(*[F.struct(F.col(f"player{n}_name").alias("name"), F.nullif(F.col(f"player{n}_id"), F.lit(0)).alias("player_id")) for n in SLOTS])
    players = events.where(valid_event()).select("game_id", F.explode(slots).alias("p")).where("p.name != ''")
    return players.select("p.name", "game_id", "p.player_id").distinct()


def _piece(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the three pieces that a name of this length is cut into."""
    pieces = MOST_EDITS + 1
    longer = length % pieces - (pieces - number)  # the last pieces take the characters left over
    size = F.floor(length / pieces).cast("int") + (longer >= 0).cast("int")
    return number * F.floor(length / pieces).cast("int") + F.greatest(longer, F.lit(0)), size


def similar_player_names(events: DataFrame) -> DataFrame:
    """Pairs of player names that differ by one or two characters, with their numbers of games.

    Two edits leave one of three pieces of a name unchanged, moved by two
    places at most. Names are therefore joined on their pieces, so only
    likely pairs are compared, and none is missed. ``same_id`` tells whether
    some player id stands beside both names.
    """
    players = _named_players(events)
    names = players.groupBy("name").agg(F.count_distinct("game_id").alias("games"), F.collect_set("player_id").alias("ids"))
    sized = players.select("name").distinct().withColumn("size", F.length("name"))

    def piece_of(length: Column, number: int, move: int) -> Column:
        start, size = _piece(length, number)
        inside = (start + move >= 0) & (start + move + size <= F.col("size"))
        return F.when(inside, F.struct(length.alias("length"), F.lit(number).alias("number"), F.substring("name", start + move + 1, size).alias("text")))

    own = F.array(*[piece_of(F.col("size"), n, 0) for n in range(MOST_EDITS + 1)])
    sought = F.array(*[piece_of(F.col("size") - less, n, move) for less in range(MOST_EDITS + 1)
                       for n in range(MOST_EDITS + 1) for move in range(-MOST_EDITS, MOST_EDITS + 1)])
    shorter = sized.select(F.col("name").alias("one"), F.explode(own).alias("piece"))
    longer = sized.select(F.col("name").alias("other"), F.explode(F.array_distinct(sought)).alias("piece")).where("piece IS NOT NULL")
    pairs = shorter.join(longer, "piece").where("one != other").select(F.least("one", "other").alias("name_a"), F.greatest("one", "other").alias("name_b")).distinct()
    near = pairs.withColumn("distance", F.levenshtein("name_a", "name_b")).where(F.col("distance") <= MOST_EDITS)
    side = lambda letter: names.select(F.col("name").alias(f"name_{letter}"), F.col("games").alias(f"games_{letter}"), F.col("ids").alias(f"ids_{letter}"))
    return near.join(side("a"), "name_a").join(side("b"), "name_b").select(
        "name_a", "name_b", "distance", "games_a", "games_b", F.arrays_overlap("ids_a", "ids_b").alias("same_id"))


def daily_player_sketches(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per game day: ``game_date`` and ``players``, a sketch of the day's distinct player ids.

    Sketches of days can be merged for any range, so a new day never needs the
    events of old ones. Games without a date in ``schedule`` are left out.
    """
    ids = F.filter(F.array(*[F.col(f"player{n}_id") for n in SLOTS]), lambda p: p != 0)
    per_game = events.where(valid_event()).select("game_id", F.explode_outer(ids).alias("player_id")) \
        .groupBy("game_id").agg(F.hll_sketch_agg("player_id", SKETCH_BITS).alias("players"))
    dated = schedule.where("game_date IS NOT NULL").select("game_id", "game_date").distinct()
    return per_game.join(dated, "game_id").groupBy("game_date").agg(F.hll_union_agg("players").alias("players"))


def active_players(sketches: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct players over the days that end with each stored day, one column per span of days."""
    reached = sketches.select("players", F.col("game_date").alias("seen"), F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age"))
    counted = reached.groupBy(F.date_add("seen", F.col("age")).alias("game_date")).agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("players")))).alias(f"players_{days}d") for days in spans])
    return counted.join(sketches.select("game_date"), "game_date", "left_semi")
