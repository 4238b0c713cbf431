"""Similar names and active players against plain versions. Names and games of the first test are made up for it."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from conftest import data_dir
from rows import events_df

from courtlog import reports
from courtlog.plans import rosters
from courtlog.sources import tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_pair_of_similar_names_is_found(spark):
    rng = random.Random(6)
    names = {"".join(rng.choices("abé𝒳 ", k=rng.choice([1, 2, 3, 4, 6, 9]))) for _ in range(160)} | {"Ann Lee", "Anne Lee", "Ann  Lee", "Ann Leigh"}
    names = sorted(names)
    ids = {name: rng.choice([0, None, 1, 2, 3]) for name in names}
    rows = [{"game_id": f"g{g}", "eventid": i, "eventnum": i, "period": 1, f"player{1 + (i + g) % 3}_name": name, f"player{1 + (i + g) % 3}_id": ids[name]}
            for i, name in enumerate(names) for g in range(1 + i % 3)]
    found = {tuple(r) for r in rosters.similar_player_names(events_df(spark, rows + rows[:9])).collect()}
    expected = {(a, b, edits(a, b), 1 + names.index(a) % 3, 1 + names.index(b) % 3, bool(ids[a]) and ids[a] == ids[b])
                for a in names for b in names if a < b and edits(a, b) <= 2}
    assert found == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_active_players_are_near_the_exact_counts(spark, folder):
    d = data_dir(folder)
    days = {r.game_id: r.game_date for r in tables.read_table(spark, d, "game_schedule").collect() if r.game_date}
    seen = defaultdict(set)
    columns = ["game_id", "eventid", "eventnum", "period", "player1_id", "player2_id", "player3_id"]
    for r in tables.read_game_events(spark, d).select(*columns).collect():
        if r.game_id in days and None not in (r.eventid, r.eventnum, r.period):
            seen[days[r.game_id]] |= {p for p in (r.player1_id, r.player2_id, r.player3_id) if p}
    found = reports.active_players_by_day(spark, d).collect()
    assert {r.game_date for r in found} == set(seen)
    for r in found:
        for span in (1, 7, 28):
            exact = len(set().union(*(seen.get(r.game_date - timedelta(k), set()) for k in range(span))))
            assert abs(r[f"players_{span}d"] - exact) <= max(1, 0.05 * exact)
