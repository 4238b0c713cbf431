"""Reusable operators over ordered logs of running totals.

A play-by-play log stores cumulative figures (a player's points so far, the
score so far). Most questions reduce to: pick the latest (or earliest) row per
key, turn running totals into increments, aggregate, then pick an argmax or
the top k. These operators do each step with built-in aggregates and windows
so that Spark can run them as partial (map-side) then final aggregation.

Row picking uses ``max_by`` / ``min_by`` with a struct ordering rather than a
sort followed by ``first``: ordering does not survive a ``groupBy``, while an
aggregate with an explicit ordering is deterministic and combines per
partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _cols(names: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    values: Sequence[str],
    latest: bool,
) -> DataFrame:
    pick = F.max_by if latest else F.min_by
    packed = F.struct(*[F.col(v) for v in values])
    ordering = F.struct(*_cols(order))
    return (
        df.groupBy(*keys)
        .agg(pick(packed, ordering).alias("_picked"))
        .select(*keys, *[F.col("_picked")[v].alias(v) for v in values])
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], values: Sequence[str]
) -> DataFrame:
    """One row per key: ``values`` taken from the row with the greatest ``order``.

    ``order`` is compared left to right, like a composite sort key. Rows must
    be filtered beforehand (for example to non-NULL values) when a NULL value
    on the last row should not win.
    """
    return _pick_per_key(df, keys, order, values, latest=True)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], values: Sequence[str]
) -> DataFrame:
    """One row per key: ``values`` from the row with the smallest ``order``."""
    return _pick_per_key(df, keys, order, values, latest=False)


def latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], spread: Sequence[str] | None = None
) -> DataFrame:
    """Whole rows: for each key, the row with the greatest ``order``.

    For wide rows this beats packing the row into a struct for ``max_by``: the
    rows stay in code-generated sorts instead of a sort-based aggregate.

    Rows are dealt to tasks by ``spread``, some of the keys (default: all),
    before they are sorted. Sorting them where they are read would hold a whole
    input split at once, and a split of compressed columns unfolds to many
    times its size; shuffled partitions are of a bounded size.
    """
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in _cols(order)])
    return df.repartition(*_cols(spread or keys)).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def running_to_increment(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[ColumnLike],
    columns: dict[str, str],
) -> DataFrame:
    """Turn running totals into increments within each partition.

    ``columns`` maps a running-total column to the name of its increment. The
    first row of a partition is measured from 0; a NULL on either side gives
    NULL. Use it on rows already reduced to one per (partition, step), so a
    partition holds one game's periods, not its raw events.
    """
    w = Window.partitionBy(*partition).orderBy(*_cols(order))
    # lag's default applies only when there is no previous row, so a NULL on
    # the previous row still gives NULL.
    return df.withColumns(
        {out: F.col(src) - F.lag(src, 1, 0).over(w) for src, out in columns.items()}
    )


def argmax_label(
    df: DataFrame, group: Sequence[str], label: str, value: str, value_alias: str | None = None
) -> DataFrame:
    """For each group, the numeric ``label`` with the largest ``value``.

    Ties go to the smallest label. Rows with a NULL value are ignored. Runs as
    one two-phase aggregate: the struct (value, -label) is maximised.
    """
    best = F.max(F.struct(F.col(value).alias("v"), (-F.col(label)).alias("neg_label")))
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*group)
        .agg(best.alias("_best"))
        .select(
            *group,
            (-F.col("_best.neg_label")).cast(df.schema[label].dataType).alias(label),
            F.col("_best.v").alias(value_alias or value),
        )
    )


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by descending ``value`` is at most k; ties can give more.

    rank = 1 + number of rows with a greater value; NULL values rank after all
    numbers. Spark plans the filter on ``rank`` as a group limit applied to each
    partition before the single-partition sort, so only about k rows per
    partition are moved.
    """
    w = Window.orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def unpivot_sides(df: DataFrame, keys: Sequence[str], sides: Sequence[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """Emit one row per side from a row holding several (name, value) pairs.

    ``sides`` lists (name column, value column) pairs; ``names`` names the two
    output columns. Reads the input once, with no union.
    """
    name_out, value_out = names
    structs = [
        F.struct(F.col(n).alias(name_out), F.col(v).alias(value_out)) for n, v in sides
    ]
    return df.select(*keys, F.inline(F.array(*structs)))


def distinct_across_columns(df: DataFrame, columns: Sequence[str], alias: str) -> DataFrame:
    """Distinct non-NULL values found in any of ``columns``, in one scan."""
    return (
        df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(alias))
        .where(F.col(alias).isNotNull())
        .distinct()
    )
