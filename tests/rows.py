"""Builders for small hand-made event logs and feed lines (made up for the tests)."""

from __future__ import annotations

import datetime

from courtlog.sources.schema import EVENT_NAMES, EVENT_SCHEMA


def events_df(spark, rows: list[dict]):
    """A game_events DataFrame; columns not given are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in EVENT_NAMES) for r in rows], EVENT_SCHEMA)


def event_line(**fields) -> str:
    """One comma-separated feed line with the 27 fields in order; missing fields empty."""
    out = []
    for name in EVENT_NAMES:
        value = fields.get(name)
        out.append("" if value is None else str(value))
    return ",".join(out)


HEADER = ",".join(n.upper() for n in EVENT_NAMES)


def lines_df(spark, files: dict[str, list[str]], start: datetime.datetime | None = None, step_ms: int = 1):
    """event_lines rows: each file's lines numbered from 1, arriving 1 ms apart."""
    start = start or datetime.datetime(2026, 1, 1, 12, 0, 0)
    rows = []
    for f_index, (name, lines) in enumerate(files.items()):
        base = start + datetime.timedelta(hours=f_index)
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, base + datetime.timedelta(milliseconds=step_ms * i), line))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, received_at timestamp_ntz, line string")
