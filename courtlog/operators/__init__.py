"""Reusable DataFrame operators over ordered logs of running totals."""

from courtlog.operators.ordered import (
    argmax_label,
    distinct_across_columns,
    earliest_per_key,
    latest_per_key,
    latest_rows,
    running_to_increment,
    top_k_with_ties,
    unpivot_sides,
)

__all__ = [
    "argmax_label",
    "distinct_across_columns",
    "earliest_per_key",
    "latest_per_key",
    "latest_rows",
    "running_to_increment",
    "top_k_with_ties",
    "unpivot_sides",
]
