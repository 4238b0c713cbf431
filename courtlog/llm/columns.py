"""Column helpers shared by the corpus operators: words, scoped values, added columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_GAP = r"[ \t-\r]+"
WORD_GAP_CHARS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for NULL."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WORD_GAP_CHARS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, WORD_GAP))).cast("long")


def scoped(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_fields(rows: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """All columns of ``rows`` and the named fields of the struct ``result``.

    A field takes the place of an input column of the same name (in any case).
    The struct comes out of a generator, so a filter on its fields runs above
    it instead of working the struct out a second time.
    """
    result = F.explode(F.array(result))
    taken = {name.lower() for name in names}
    kept = [name for name in rows.columns if name.lower() not in taken]
    nested = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("given"), result.alias("found")) if kept \
        else rows.select(result.alias("found"))
    return nested.select(*[F.col("given").getField(c).alias(c) for c in kept],
                         *[F.col("found").getField(n).alias(n) for n in names])
