"""Build-ups of baskets against a plain search, and intervals of averages against the textbook formula."""

from __future__ import annotations

import random
from collections import defaultdict
from math import sqrt
from statistics import stdev

import pytest
from conftest import data_dir
from rows import events_df

from courtlog import reports
from courtlog.plans import build_ups, flow, intervals

# Plays made up for the test; the second text is the other side's part of the same event.
PLAYS = [("MISS Lee Jump Shot", None), ("Lee REBOUND (Off:1 Def:0)", None), ("Lee Layup (2 PTS)", None), ("Lee Free Throw 1 of 2 (1 PTS)", None),
         ("Lee Turnover", "Kim STEAL (1 STL)"), ("Lee Turnover", None), ("SUB: Lee FOR Kim", None), ("MISS Lee Layup", "Kim BLOCK (1 BLK)")]


def plain_search(rows):
    found = []
    games = defaultdict(list)
    for r in rows:
        games[r["game_id"]].append(r)
    for game, plays in games.items():
        plays.sort(key=lambda r: (r["period"], r["eventnum"], r["eventid"]))
        ball = []
        for r in plays:
            texts = {s: r.get(f"{s}description") for s in ("home", "visitor")}
            acting = [s for s, t in texts.items() if t and not any(m in t for m in flow.DEFENSIVE_MARKERS)]
            if len(acting) == 1:
                ball.append((r["period"], r["eventnum"], acting[0], texts[acting[0]], texts))
        for at, (period, number, side, text, _) in enumerate(ball):
            if "PTS" not in text or "Free Throw" in text:
                continue
            first = at
            while first and ball[first - 1][0] == period and ball[first - 1][2] == side and ("MISS" in ball[first - 1][3] or "REBOUND" in ball[first - 1][3]) \
                    and "PTS" not in ball[first - 1][3] and "Turnover" not in ball[first - 1][3]:
                first -= 1
            missed = [ball[i][1] for i in range(first, at - 1) if "MISS" in ball[i][3] and "REBOUND" in ball[i + 1][3]]
            if missed:
                found.append((game, "second_chance", side, period, missed[0], number))
            last = ball[first - 1] if first else None
            if last and last[0] == period and last[2] != side and "Turnover" in last[3] and "STEAL" in (last[4][side] or ""):
                found.append((game, "steal", side, period, last[1], number))
    return sorted(found)


def test_every_build_up_is_found(spark):
    rng = random.Random(3)
    rows = []
    for n in range(1500):
        text, other = rng.choice(PLAYS)
        sides = rng.sample(["home", "visitor"], 2) if rng.random() < 0.3 else ["home", "visitor"]
        rows.append({"game_id": f"g{n % 3}", "eventid": n, "eventnum": n, "period": 1 + n // 400, f"{sides[0]}description": text, f"{sides[1]}description": other})
    expected = plain_search(rows)
    assert {r[1] for r in expected} == {"second_chance", "steal"}
    assert sorted(tuple(r) for r in build_ups.basket_build_ups(events_df(spark, rows)).collect()) == expected


def test_no_events_give_no_build_ups_and_no_intervals(spark):
    assert build_ups.basket_build_ups(events_df(spark, [])).collect() == []
    assert intervals.team_average_intervals(events_df(spark, [])).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intervals_agree_with_the_formula_for_a_mean(spark, folder):
    points = defaultdict(list)
    for r in reports.game_final_scores(spark, data_dir(folder)).collect():
        for team, scored in ((r.visitor_team, r.visitor_points), (r.home_team, r.home_points)):
            if team is not None and scored is not None:
                points[team].append(scored)
    found = reports.team_average_intervals(spark, data_dir(folder))
    rows = found.collect()
    assert {r.team: r.games for r in rows} == {team: len(p) for team, p in points.items()}
    for r in rows:
        scored = points[r.team]
        assert r.avg_points == pytest.approx(sum(scored) / r.games)
        assert min(scored) <= r.low <= r.avg_points <= r.high <= max(scored)
        if r.games >= 20:
            assert r.high - r.low == pytest.approx(2 * 1.96 * stdev(scored) / sqrt(r.games), rel=0.2)
    assert sorted(rows) == sorted(found.collect())
