"""Whole rows are shuffled before they are sorted or compared, so that no task holds a whole input split.

The events and lines are made up for the tests.
"""

from __future__ import annotations

from rows import HEADER, event_line, events_df, lines_df

from courtlog.plans import events, flow, stints
from courtlog.sources import event_table, feed


def where_rows_are_read(df) -> str:
    """The part of the physical plan below its shuffle."""
    parts = df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(")
    assert len(parts) == 2
    return parts[1]


def feed_lines(spark):
    return lines_df(spark, {"a.csv": [HEADER, event_line(eventid=1, eventnum=1, game_id="G", score="0 - 2"), "bad"],
                            "b.csv": [event_line(eventid=1, eventnum=1, game_id="G", score="0 - 3")]})


def test_the_latest_versions_are_chosen_after_the_shuffle(spark):
    log = feed.current_log(feed_lines(spark))
    assert "Sort" not in where_rows_are_read(log)
    assert [r.score for r in log.collect()] == ["0 - 3"]


def test_repeated_lines_are_dropped_after_the_shuffle(spark):
    lines = feed_lines(spark)
    parsed = event_table.parsed_load(lines.union(lines))
    below = where_rows_are_read(parsed)
    assert "Sort" not in below and "Aggregate" not in below
    assert parsed.count() == 4


def table_rows(spark):
    row = {"eventid": 1, "eventnum": 1, "game_id": "G", "period": 1}
    return events_df(spark, [row, row, row | {"score": ""}, row | {"period": None}])


def test_copies_are_counted_after_the_shuffle(spark):
    clean = events.clean_event_table(table_rows(spark))
    below = where_rows_are_read(clean)
    assert "Sort" not in below and "Aggregate" not in below
    assert {(r.score, r.copies) for r in clean.collect()} == {(None, 2), ("", 1)}


def test_possessions_need_one_shuffle(spark):
    found = flow.possession_segmentation(events.distinct_events(table_rows(spark)))
    below = where_rows_are_read(found)
    assert "Sort" not in below and "Aggregate" not in below


def test_rows_of_one_event_have_a_fixed_order(spark):
    shot = {"eventid": 1, "eventnum": 1, "game_id": "G", "period": 1, "homedescription": "Ann Layup (2 PTS)", "player1_team_nickname": "Hens"}
    rows = [shot, shot | {"score": "0 - 2"}]
    for given in (rows, rows[::-1]):
        found = flow.possession_segmentation(events_df(spark, given).coalesce(1)).collect()
        assert [(r.plays, r.points) for r in found] == [(2, 2)]


def test_arrays_of_stints_are_gathered_from_summed_up_rows(spark):
    ann = {"game_id": "G", "period": 1, "player1_id": 1, "player1_team_id": 10}
    bea = {"player2_id": 2, "player2_team_id": 10}
    found = stints.player_stints(events_df(spark, [
        ann | {"eventid": 1, "eventnum": 1},
        ann | {"eventid": 2, "eventnum": 2, "homedescription": "Ann Layup (2 PTS)"},
        ann | bea | {"eventid": 3, "eventnum": 3, "homedescription": "SUB: Bea FOR Ann"},
        ann | {"eventid": 4, "eventnum": 4, "player1_id": 2, "homedescription": "Bea 3PT Jump Shot (3 PTS)"},
    ]))
    shuffled = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(")
    where_read = [part.split("Scan")[0] for part in shuffled if "Scan" in part]
    assert len(where_read) == 2
    assert all("HashAggregate" in part and "ObjectHashAggregate" not in part and "Sort" not in part for part in where_read)
    assert {(r.player_id, r.start_eventnum, r.end_eventnum, r.points_for, r.points_against) for r in found.collect()} == {(1, 1, 3, 2, 0), (2, 3, 4, 3, 0)}
