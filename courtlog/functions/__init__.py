"""Column expressions for play-by-play text: point patterns, scores, clocks."""

from courtlog.functions.expressions import (
    PTS,
    clock_seconds,
    digits_to_int,
    has_pts,
    loose_points,
    present,
    round_ratio,
    score_parts,
    scoring_event,
    signed_int,
    strict_points,
    strict_points_of,
    valid_event,
)

__all__ = [
    "PTS",
    "clock_seconds",
    "digits_to_int",
    "has_pts",
    "loose_points",
    "present",
    "round_ratio",
    "score_parts",
    "scoring_event",
    "signed_int",
    "strict_points",
    "strict_points_of",
    "valid_event",
]
