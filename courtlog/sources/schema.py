"""The 27-column play-by-play event schema.

Every reader in courtlog produces these columns, in this order, with these
types. Column names are lower case; every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The event row, in file order: (name, Spark SQL type).
EVENT_COLUMNS: list[tuple[str, str]] = [
    ("eventid", "int"),
    ("eventnum", "int"),
    ("game_id", "string"),
    ("homedescription", "string"),
    ("pctimestring", "string"),
    ("period", "int"),
    ("player1_id", "int"),
    ("player1_name", "string"),
    ("player1_team_abbreviation", "string"),
    ("player1_team_city", "string"),
    ("player1_team_id", "int"),
    ("player1_team_nickname", "string"),
    ("player2_id", "int"),
    ("player2_name", "string"),
    ("player2_team_abbreviation", "string"),
    ("player2_team_city", "string"),
    ("player2_team_id", "int"),
    ("player2_team_nickname", "string"),
    ("player3_id", "int"),
    ("player3_name", "string"),
    ("player3_team_abbreviation", "string"),
    ("player3_team_city", "string"),
    ("player3_team_id", "int"),
    ("player3_team_nickname", "string"),
    ("score", "string"),
    ("scoremargin", "string"),
    ("visitordescription", "string"),
]

EVENT_FIELD_COUNT = len(EVENT_COLUMNS)
EVENT_NAMES: list[str] = [name for name, _ in EVENT_COLUMNS]
INT_COLUMNS: frozenset[str] = frozenset(n for n, t in EVENT_COLUMNS if t == "int")
EVENT_DDL = ", ".join(f"{name} {typ}" for name, typ in EVENT_COLUMNS)

_SPARK_TYPES = {"int": T.IntegerType(), "string": T.StringType()}
EVENT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[typ], True) for name, typ in EVENT_COLUMNS]
)

# Provenance columns carried by rows that came from the live feed.
FEED_COLUMNS: list[tuple[str, str]] = [
    ("source_file", "string"),
    ("line_no", "bigint"),
    ("received_at", "timestamp"),
]
