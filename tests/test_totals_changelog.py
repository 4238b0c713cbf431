"""Changes of the players' totals against a full recount after every delivery."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from conftest import data_dir
from rows import event_line, lines_df

from courtlog.plans import changelog
from courtlog.sources import feed, tables


def recount(lines):
    """Replay the deliveries one by one; after each, count every player of the touched games anew."""
    arrived = {}
    for r in lines.select("source_file", "received_at").collect():
        arrived[r.source_file] = min(arrived.get(r.source_file, r.received_at), r.received_at)
    events = defaultdict(list)
    for r in feed.accepted_events(lines).collect():
        events[r.source_file].append(r)
    games, totals, found = defaultdict(dict), defaultdict(lambda: [0, 0]), set()

    def points_of(game):
        last = {}
        for r in games[game].values():
            texts = (r.visitordescription or "", r.homedescription or "")
            runs = [re.findall(r"\((\d+) PTS\)", t) for t in texts]
            if any("PTS" in t for t in texts) and r.player1_id and (runs[0] or runs[1]):
                last[r.player1_id] = max(last.get(r.player1_id, (-1, -1, 0)), (r.eventid, r.eventnum, int((runs[0] or runs[1])[-1])))
        return {player: p for player, (_, _, p) in last.items()}

    for file in sorted(arrived, key=lambda f: (arrived[f], f)):
        change = defaultdict(lambda: [0, 0])
        touched = {r.game_id for r in events[file]}
        for sign in (-1, 1):
            for game in touched:
                for player, points in points_of(game).items():
                    change[player][0] += sign
                    change[player][1] += sign * points
            if sign < 0:
                for r in events[file]:
                    old = games[r.game_id].get(r.eventnum)
                    if old is None or (r.received_at, r.source_file, r.line_no) > (old.received_at, old.source_file, old.line_no):
                        games[r.game_id][r.eventnum] = r
        for player, (n, points) in change.items():
            totals[player][0] += n
            totals[player][1] += points
            if n or points:
                found.add((file, player, n, points, totals[player][1]))
    return found, {(player, n, points) for player, (n, points) in totals.items() if n}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_equal_a_recount_after_each_delivery(spark, folder):
    lines = tables.read_event_lines(spark, data_dir(folder))
    changes = changelog.player_totals_changes(lines)
    expected, totals = recount(lines)
    rows = [tuple(r) for r in changes.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert {tuple(r) for r in changelog.season_totals(changes).collect()} == totals


def test_a_correction_can_take_a_game_away(spark):
    def basket(player, points, num=1):
        return event_line(eventid=num, eventnum=num, game_id="g", period=1, player1_id=player, homedescription=f"Lee Layup ({points} PTS)")

    # A made-up game: the basket turns out to be another player's, then is worth less.
    lines = lines_df(spark, {"a": [basket(7, 3)], "b": [basket(8, 3)], "c": [basket(8, 2)]})
    rows = {tuple(r) for r in changelog.player_totals_changes(lines.union(lines)).collect()}
    assert rows == {("a", 7, 1, 3, 3), ("b", 7, -1, -3, 0), ("b", 8, 1, 3, 3), ("c", 8, 0, -1, 2)}
    assert changelog.player_totals_changes(lines.where("false")).collect() == []
