"""Feed lines: quoting, headers, rejects, id formats and version choice.

All lines here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime
import os
import re

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from rows import HEADER, event_line, lines_df

from courtlog.sources import feed, tables
from courtlog.sources.schema import EVENT_COLUMNS


def test_line_kinds_and_parsing(spark):
    good = event_line(eventid="10", eventnum="1", game_id="G1", homedescription='"Shot, from deep (3 PTS)"',
                      period="1", player1_id="300000.0", score="0 - 3")
    lines = {
        "feed/a.csv": [
            "pbp export 2026-01-01 batch 1",      # preamble
            HEADER,
            good + "\r",                           # CRLF line
            HEADER.lower(),                        # repeated header, lower case
            "   ",                                 # blank
            ",".join(["1"] * 26),                  # one field short
            event_line(eventid="n/a", eventnum="2", game_id="G1"),
            event_line(eventid="11", eventnum="2", game_id=""),
            event_line(eventid="12", eventnum="3", game_id="G1") + ",,",  # two extra fields
        ]
    }
    parsed = feed.parse_lines(lines_df(spark, lines)).orderBy("line_no").collect()
    kinds = [r["kind"] for r in parsed]
    assert kinds == ["field_count", "header", "event", "header", "blank", "field_count", "bad_key", "bad_key", "field_count"]
    event = parsed[2]
    assert event["homedescription"] == "Shot, from deep (3 PTS)"
    assert event["player1_id"] == 300000
    assert event["visitordescription"] is None      # empty last field -> NULL
    assert event["score"] == "0 - 3"


def test_doubled_quotes_and_trimming(spark):
    line = event_line(eventid=" 5 ", eventnum="1", game_id=" G9 ", homedescription='"He said ""go"", then scored"')
    row = feed.parse_lines(lines_df(spark, {"f.csv": [line]})).collect()[0]
    assert row["kind"] == "event"
    assert row["eventid"] == 5 and row["game_id"] == "G9"
    assert row["homedescription"] == 'He said "go", then scored'


def test_latest_version_wins_and_copies_count_once(spark):
    first = event_line(eventid="7", eventnum="4", game_id="G1", homedescription="Shot (2 PTS)")
    fixed = event_line(eventid="7", eventnum="4", game_id="G1", homedescription="Shot (3 PTS)")
    lines = lines_df(spark, {"feed/pbp.csv": [first], "feed/corr.csv": [fixed]})
    doubled = lines.unionByName(lines)  # every line delivered twice
    log = feed.current_log(doubled).collect()
    assert len(log) == 1
    assert log[0]["homedescription"] == "Shot (3 PTS)"
    assert log[0]["source_file"] == "feed/corr.csv"
    counts = {(r["source_file"], r["kind"]): r["lines"] for r in feed.rejects_by_file(doubled).collect()}
    assert counts == {("feed/pbp.csv", "event"): 1, ("feed/corr.csv", "event"): 1}


def test_same_arrival_ties_go_to_greater_file_then_line(spark):
    t = datetime.datetime(2026, 1, 1)
    a = event_line(eventid="1", eventnum="1", game_id="G", homedescription="a")
    b = event_line(eventid="1", eventnum="1", game_id="G", homedescription="b")
    c = event_line(eventid="1", eventnum="1", game_id="G", homedescription="c")
    rows = [("f1", 1, t, a), ("f2", 1, t, b), ("f2", 2, t, c)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, received_at timestamp_ntz, line string")
    assert feed.current_log(lines).collect()[0]["homedescription"] == "c"


def test_event_versions_and_duplicate_deliveries(spark):
    v1 = event_line(eventid="1", eventnum="1", game_id="G", homedescription="x")
    v2 = event_line(eventid="1", eventnum="1", game_id="G", homedescription="y")
    same = event_line(eventid="2", eventnum="2", game_id="G", homedescription="z")
    lines = lines_df(spark, {"f1": [v1, same], "f2": [v2, same]})
    lines = lines.unionByName(lines.where("source_file = 'f1'"))
    versions = {r["eventnum"]: (r["versions"], r["changed"]) for r in feed.event_versions(lines).collect()}
    assert versions == {1: (2, True), 2: (2, False)}
    dup = feed.duplicate_deliveries(lines).collect()
    assert [(r["source_file"], r["copies"], r["distinct_lines"], r["extra_rows"]) for r in dup] == [("f1", 2, 2, 2)]


def _brute_force_current_log(path: str) -> list[tuple]:
    """The current log read line by line with Python's csv module, one dict per event key."""
    integer = re.compile(r"-?[0-9]+(\.0)?")

    def clean(field: str):
        field = field.strip(" ")
        return field if field != "" else None

    def to_int(text):
        if text is None or not integer.fullmatch(text):
            return None
        value = int(text[:-2] if text.endswith(".0") else text)
        return value if -(2**31) <= value < 2**31 else None

    best: dict = {}
    for r in pq.read_table(path).to_pylist():
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text.strip(" ") == "":
            continue
        fields = [clean(f) for f in next(csv.reader([text], quotechar='"', doublequote=True))]
        if fields[0] is not None and fields[0].lower() == "eventid":
            continue
        if len(fields) != len(EVENT_COLUMNS):
            continue
        row = {name: (to_int(v) if typ == "int" else v) for (name, typ), v in zip(EVENT_COLUMNS, fields)}
        if row["eventid"] is None or row["eventnum"] is None or row["game_id"] is None:
            continue
        order = (r["received_at"], r["source_file"], r["line_no"])
        key = (row["game_id"], row["eventnum"])
        if key not in best or order > best[key][0]:
            best[key] = (order, [*row.values(), r["source_file"], r["line_no"], r["received_at"]])
    return sorted(tuple(str(v) for v in row) for _, row in best.values())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_current_log_matches_a_line_by_line_csv_reading(spark, name):
    folder = data_dir(name)
    log = feed.current_log(tables.read_event_lines(spark, folder))
    got = sorted(tuple(str(v) for v in row) for row in log.collect())
    assert got == _brute_force_current_log(os.path.join(folder, "event_lines.parquet"))


def test_integers_are_read_from_whole_numbers_only(spark):
    texts = {"7": 7, "-7": -7, "007": 7, "7.0": 7, "2147483647": 2147483647, "2147483648": None, "+7": None, "7.5": None, "7.00": None,
             "7 .0": None, "\t7": None, "-": None, ".0": None, "": None, "seven": None}
    lines = [event_line(eventid=1, eventnum=n, game_id="G", period=text) for n, text in enumerate(texts)]
    parsed = feed.parse_lines(lines_df(spark, {"f.csv": lines})).orderBy("eventnum").collect()
    assert dict(zip(texts, (r.period for r in parsed))) == texts


def test_a_missing_line_is_no_event(spark):
    missing = lines_df(spark, {"f.csv": ["x"]}).selectExpr("source_file", "line_no", "received_at", "cast(NULL AS string) AS line")
    assert feed.accepted_events(missing).count() == 0


def test_the_code_for_a_line_is_short_enough_to_be_compiled(spark, capsys):
    """The JVM interprets methods of over 8,000 bytes, which makes parsing several times slower."""
    feed.accepted_events(lines_df(spark, {"f.csv": [HEADER]})).explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
