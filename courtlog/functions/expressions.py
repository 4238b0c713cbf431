"""Column expressions over the event row.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. Each takes column names or Columns
and returns a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker of a scoring play in the description text. Case-sensitive: a
# lower-case "pts" does not mark a scoring play.
PTS = "PTS"

# The running total of the scorer written as "(N PTS)"; the greedy prefix
# makes the match the last one in the text.
STRICT_POINTS_PATTERN = r"(?s).*\((\d+) PTS\)"
# The first "N PTS", parentheses optional.
LOOSE_POINTS_PATTERN = r"(\d+) PTS"
# A whole score margin: optional minus, then digits, nothing else.
MARGIN_PATTERN = r"^-?[0-9]+$"
# A clock reading "m:ss".
CLOCK_PATTERN = r"^[0-9]+:[0-9][0-9]$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """Not NULL and not the empty string."""
    c = col(c)
    return c.isNotNull() & (c != "")


def has_pts(c: str | Column) -> Column:
    """True when the text contains the scoring marker; never NULL."""
    return F.coalesce(col(c).contains(PTS), F.lit(False))


def scoring_event(home: str = "homedescription", visitor: str = "visitordescription") -> Column:
    return has_pts(home) | has_pts(visitor)


def digits_to_int(c: str | Column) -> Column:
    """Integer value of a text made of ASCII digits only; NULL otherwise."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def signed_int(c: str | Column) -> Column:
    """Integer value of an optional minus and digits; NULL otherwise."""
    c = col(c)
    return F.when(c.rlike(MARGIN_PATTERN), c.try_cast("int"))


def strict_points_of(c: str | Column) -> Column:
    """The N of the last "(N PTS)" in one text, NULL if there is none."""
    return digits_to_int(F.regexp_extract(col(c), STRICT_POINTS_PATTERN, 1))


def strict_points(home: str = "homedescription", visitor: str = "visitordescription") -> Column:
    """Scorer's running total: the visitor text wins when both sides parse."""
    return F.coalesce(strict_points_of(visitor), strict_points_of(home))


def loose_points(home: str = "homedescription", visitor: str = "visitordescription") -> Column:
    """First "N PTS" of the home text when it holds the marker, else of the visitor text."""
    text = F.when(has_pts(home), col(home)).otherwise(col(visitor))
    return digits_to_int(F.regexp_extract(text, LOOSE_POINTS_PATTERN, 1))


def score_parts(score: str | Column = "score") -> tuple[Column, Column]:
    """(visitor, home) points of a running score "<visitor> - <home>".

    Spaces are removed, the text is split on '-', and each part is an integer
    or NULL. Works for both "10-8" and "10 - 8".
    """
    parts = F.split(F.replace(col(score), F.lit(" "), F.lit("")), "-", -1)
    return digits_to_int(F.get(parts, 0)), digits_to_int(F.get(parts, 1))


def clock_seconds(c: str | Column = "pctimestring") -> Column:
    """Seconds left on an "m:ss" clock, NULL if the text is not a clock."""
    c = col(c)
    parts = F.split(c, ":", 2)
    return F.when(
        c.rlike(CLOCK_PATTERN),
        F.get(parts, 0).try_cast("int") * 60 + F.get(parts, 1).try_cast("int"),
    )


def round_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """numerator / denominator of two integers, rounded half away from zero.

    Exact integer arithmetic, so 1.005 rounds to 1.01 and the result does not
    depend on binary floating point. NULL when the denominator is 0 or NULL.
    """
    n = col(numerator).cast("long")
    d = F.abs(col(denominator).cast("long"))
    factor = 10**scale
    # floor(a / b) for non-negative longs, exactly: (a - a % b) is a multiple of b.
    a = F.abs(n) * (2 * factor) + d
    b = d * 2
    magnitude = ((a - a % b) / b).cast("long")
    sign = F.signum(n) * F.signum(col(denominator).cast("long"))
    return F.when(d != 0, sign * magnitude / F.lit(float(factor)))


def valid_event() -> Column:
    """A loaded row that is a real event: keys present.

    Drops the header rows and junk rows that text loads add, and most rows
    whose fields slid across columns.
    """
    return (
        F.col("eventid").isNotNull()
        & F.col("eventnum").isNotNull()
        & F.col("period").isNotNull()
        & present("game_id")
    )
