"""courtlog: play-by-play analytics on Spark.

Reads basketball play-by-play event logs (a typed event table, or raw feed
lines), turns the running totals written in the play text into per-game,
per-period and per-player figures, and answers season questions with plain
DataFrame plans that Catalyst can optimise end to end.

Subpackages:

* ``sources``   -- the 27-column schema, table readers, feed-line ingest,
                   staged subtotal files and the managed event table.
* ``functions`` -- column expressions: point patterns, score parsing, clocks.
* ``operators`` -- reusable DataFrame operators over ordered logs
                   (latest per key, running total to increment, argmax,
                   top-k with ties, side unpivot, population share).
* ``plans``     -- the analyses themselves, one function per question.
* ``streaming`` -- Structured Streaming versions of the live feed views.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
