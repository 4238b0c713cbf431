"""Ingest of raw live-feed lines into the typed event log.

The feed arrives as text files of comma-separated lines. A file usually starts
with a junk preamble line, then a header; headers can repeat, lines can end in
a carriage return, ids can be written as ``300000.0``, and fields holding a
comma are double-quoted. Late correction files and whole-game re-sends
deliver new versions of events already seen.

Everything here is built from Spark column expressions: the line is split by a
quote-aware regular expression inside the JVM, and the latest version of each
event is chosen by ``row_number`` over (game_id, eventnum), each game in one
task. No row goes through Python.

Line kinds:

* ``blank``        -- nothing but spaces.
* ``header``       -- first field equals ``eventid`` in any case.
* ``event``        -- 27 fields, integer eventid and eventnum, non-empty game_id.
* ``field_count``  -- a reject: not 27 fields once quotes are honoured.
* ``bad_key``      -- a reject: 27 fields but a key field is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.operators import latest_rows
from courtlog.sources.schema import EVENT_COLUMNS, EVENT_FIELD_COUNT, EVENT_NAMES

# One field followed by its comma: a double-quoted field (inner quotes doubled)
# or any run of non-commas. A comma is appended to the line first, so the
# matches tile the whole line and the number of matches is the field count.
FIELD_PATTERN = r'("[^"]*(?:""[^"]*)*"|[^,]*),'

EVENT_KINDS = ("blank", "header", "event", "field_count", "bad_key")
REJECT_KINDS = ("field_count", "bad_key")


def _clean_field(raw: Column) -> Column:
    """Trim spaces, remove enclosing quotes (undoubling inner ones), '' -> NULL."""
    t = F.trim(raw)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = t.substr(F.lit(2), F.length(t) - 2)
    value = F.when(quoted, F.trim(F.replace(inner, F.lit('""'), F.lit('"')))).otherwise(t)
    return F.when(value != "", value)


def _int_field(text: Column) -> Column:
    """Integer value of a cleaned field, which may end in ".0"; NULL if not an integer."""
    return F.regexp_extract(text, r"^(-?[0-9]+)(\.0)?\z", 1).try_cast("int")


def split_fields(text: Column) -> Column:
    """The cleaned fields of a line, as an array.

    Few lines hold a quote: those are split by a regular expression and
    unquoted, all others are split at their commas and trimmed.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(FIELD_PATTERN), 1), _clean_field)
    plain = F.transform(F.split(text, ",", -1), lambda field: F.nullif(F.trim(field), F.lit("")))
    return F.when(text.contains('"'), quoted).otherwise(plain)


def typed_fields(field: dict[str, Column]) -> dict[str, Column]:
    """The 27 event columns from their cleaned text fields."""
    return {name: (_int_field(field[name]) if typ == "int" else field[name]) for name, typ in EVENT_COLUMNS}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every feed line and parse the event lines.

    Input columns: source_file, line_no, received_at, line. Output: those
    four plus ``kind`` and the 27 typed event columns (meaningful when the
    line is an event). Repeated deliveries are kept; callers decide how to count them.

    ``kind`` is produced by a generator so that filters on it placed by
    callers stay above the split instead of being pushed below it with a
    second copy of the parsing expressions.
    """
    meta = ["source_file", "line_no", "received_at", "line"]
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.regexp_replace(line, r"\r\z", "")).otherwise(line)
    split = lines.select(*meta, text.alias("_text")).select(
        *meta,
        (F.trim("_text") == "").alias("_blank"),
        split_fields(F.col("_text")).alias("_f"),
    )
    field = {name: F.get(F.col("_f"), i) for i, name in enumerate(EVENT_NAMES)}
    typed = typed_fields(field)
    is_header = F.coalesce(F.lower(field["eventid"]) == "eventid", F.lit(False))
    key_ok = typed["eventid"].isNotNull() & typed["eventnum"].isNotNull() & typed["game_id"].isNotNull()
    kind = (
        F.when(F.col("_blank"), "blank")
        .when(is_header, "header")
        .when(F.size("_f") != EVENT_FIELD_COUNT, "field_count")
        .when(~key_ok, "bad_key")
        .otherwise("event")
    )
    # Only ``kind`` comes out of the generator: a caller's filter on it runs
    # right above, and the fields are typed only for the rows it keeps.
    classified = split.select("*", F.explode(F.array(kind)).alias("kind"))
    return classified.select(*meta, "kind", *[typed[name].alias(name) for name in EVENT_NAMES])


def accepted_events(lines: DataFrame) -> DataFrame:
    """Every event line, every version; repeated deliveries still repeated."""
    return parse_lines(lines).where(F.col("kind") == "event").drop("kind", "line")


def current_log(lines: DataFrame) -> DataFrame:
    """The typed event log: one row per (game_id, eventnum), latest version.

    The version with the latest received_at wins, ties going to the greater
    source_file and then the greater line_no. Output: the 27 event columns
    plus source_file, line_no and received_at of the chosen line. Identical
    repeated deliveries cannot change the choice, so they need no separate
    de-duplication pass.
    """
    events = accepted_events(lines)
    log = latest_rows(events, ["game_id", "eventnum"], ["received_at", "source_file", "line_no"], spread=["game_id"])
    return log.select(*EVENT_NAMES, "source_file", "line_no", "received_at")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Lines with repeated deliveries of one (source_file, line_no) counted once.

    They are dealt to tasks first: dropping repeats sorts whole rows, and an
    input split can hold far more of them than a shuffled partition.
    """
    return lines.repartition("source_file", "line_no").dropDuplicates(["source_file", "line_no"])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, header nor event, with the reason."""
    rejects = parse_lines(lines).where(F.col("kind").isin(*REJECT_KINDS))
    return unique_lines(rejects.select("source_file", "line_no", "line", F.col("kind").alias("reason")))


def rejects_by_file(lines: DataFrame) -> DataFrame:
    """Lines per (source_file, kind), repeated deliveries counted once."""
    return (
        unique_lines(parse_lines(lines).select("source_file", "line_no", "kind"))
        .groupBy("source_file", "kind")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def event_versions(lines: DataFrame) -> DataFrame:
    """Events delivered in two or more files, with arrival span and change flag.

    One row per (game_id, eventnum) seen in at least two distinct files:
    versions (distinct deliveries), first and last arrival, and whether the
    parsed field values differ between versions.
    """
    events = unique_lines(accepted_events(lines))
    # min and max of the whole parsed row differ exactly when versions differ;
    # struct comparison treats NULL fields as equal to each other.
    content = F.struct(*[F.col(n) for n in EVENT_NAMES])
    grouped = events.groupBy("game_id", "eventnum").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("source_file").alias("_first_file"),
        F.max("source_file").alias("_last_file"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return grouped.where(F.col("_first_file") != F.col("_last_file")).select(
        "game_id",
        "eventnum",
        "versions",
        "first_received",
        "last_received",
        (F.col("_lo") != F.col("_hi")).alias("changed"),
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Feed files delivered more than once.

    copies is the greatest number of rows sharing one line number in the file;
    extra_rows is how many rows the file has beyond its distinct lines.
    """
    per_line = lines.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("source_file").agg(
        F.max("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("n").alias("_rows"),
    )
    return per_file.where(F.col("copies") > 1).select(
        "source_file",
        "copies",
        "distinct_lines",
        (F.col("_rows") - F.col("distinct_lines")).alias("extra_rows"),
    )


# --- SQL statements of the same results, for DuckDB over a view ``event_lines`` ---

def _sql_int(x: str) -> str:
    return rf"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace({x}, '\.0$', '') AS INTEGER) END"


_SQL_FIELDS = ",\n    ".join(
    (_sql_int(f"f[{i + 1}]") if typ == "int" else f"f[{i + 1}]") + f" AS {name}"
    for i, (name, typ) in enumerate(EVENT_COLUMNS)
)

# CTEs ``feed_parsed`` (every line with its kind and typed fields) and
# ``feed_log`` (the latest version of each event); later statements append
# their own CTEs and a final SELECT.
FEED_LOG_CTE = rf"""WITH feed_text AS (
  SELECT source_file, line_no, received_at, line, regexp_replace(line, '\r$', '') AS txt
  FROM event_lines
),
feed_fields AS (
  SELECT source_file, line_no, received_at, line, trim(txt) = '' AS is_blank,
    list_transform(
      regexp_extract_all(txt || ',', '("[^"]*(?:""[^"]*)*"|[^,]*),', 1),
      lambda x: nullif(CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"')
                            THEN trim(replace(substr(trim(x), 2, length(trim(x)) - 2), '""', '"'))
                            ELSE trim(x) END, '')) AS f
  FROM feed_text
),
feed_parsed AS (
  SELECT source_file, line_no, received_at, line,
    CASE WHEN is_blank THEN 'blank'
         WHEN coalesce(lower(f[1]) = 'eventid', false) THEN 'header'
         WHEN len(f) <> 27 THEN 'field_count'
         WHEN ({_sql_int("f[1]")}) IS NULL OR ({_sql_int("f[2]")}) IS NULL OR f[3] IS NULL THEN 'bad_key'
         ELSE 'event' END AS kind,
    {_SQL_FIELDS}
  FROM feed_fields
),
feed_log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {", ".join(EVENT_NAMES)}, source_file, line_no, received_at,
      row_number() OVER (PARTITION BY game_id, eventnum ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM feed_parsed WHERE kind = 'event')
  WHERE rn = 1
)"""

INGEST_EVENT_LINES_SQL = FEED_LOG_CTE + "\nSELECT * FROM feed_log"

REJECTS_BY_FILE_SQL = FEED_LOG_CTE + """,
unique_parsed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS k FROM feed_parsed) WHERE k = 1
)
SELECT source_file, kind, count(*) AS lines FROM unique_parsed GROUP BY source_file, kind"""

EVENT_VERSIONS_SQL = FEED_LOG_CTE + f""",
unique_events AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS k FROM feed_parsed WHERE kind = 'event') WHERE k = 1
)
SELECT game_id, eventnum, count(*) AS versions, min(received_at) AS first_received, max(received_at) AS last_received,
  count(DISTINCT ({", ".join(EVENT_NAMES)})) > 1 AS changed
FROM unique_events GROUP BY game_id, eventnum HAVING count(DISTINCT source_file) >= 2"""

DUPLICATE_DELIVERIES_SQL = """WITH per_line AS (
  SELECT source_file, line_no, count(*) AS n FROM event_lines GROUP BY source_file, line_no
)
SELECT source_file, max(n) AS copies, count(*) AS distinct_lines, sum(n) - count(*) AS extra_rows
FROM per_line GROUP BY source_file HAVING max(n) > 1"""

REJECTED_FEED_LINES_SQL = FEED_LOG_CTE + """
SELECT source_file, line_no, line, kind AS reason FROM (
  SELECT * FROM feed_parsed QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1)
WHERE kind IN ('field_count', 'bad_key')"""
