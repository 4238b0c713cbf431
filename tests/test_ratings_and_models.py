"""Ratings, sketches and models checked against brute-force versions and held-out accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from rows import events_df

from courtlog.plans import approx, events, games, players, ratings, season
from courtlog.sources import tables


@pytest.fixture(scope="module")
def ev(spark):
    return events.valid_events(tables.read_game_events(spark, data_dir("sf0.01")))


@pytest.fixture(scope="module")
def finals(ev):
    return [r.asDict() for r in ratings.decided_games(ev).collect()]


def test_massey_solves_the_normal_equations(spark, ev, finals):
    got = {r["team"]: (r["rating"], r["games"]) for r in ratings.massey_team_ratings(spark, ev).collect()}
    teams = sorted({g["home_team"] for g in finals} | {g["visitor_team"] for g in finals})
    idx = {t: i for i, t in enumerate(teams)}
    x = np.zeros((len(finals), len(teams)))
    y = np.zeros(len(finals))
    for k, g in enumerate(finals):
        x[k, idx[g["home_team"]]] = 1.0
        x[k, idx[g["visitor_team"]]] = -1.0
        y[k] = g["home_points"] - g["visitor_points"]
    # Minimum-norm least squares gives ratings summing to zero per connected group.
    brute = np.linalg.lstsq(x, y, rcond=None)[0]
    assert set(got) == set(teams)
    for t in teams:
        assert got[t][0] == pytest.approx(brute[idx[t]], abs=1e-6)
    residual = lambda r: float(np.sum((x @ r - y) ** 2))
    assert residual(np.array([got[t][0] for t in teams])) <= residual(brute) + 1e-6


def test_pagerank_is_the_stationary_vector(spark, ev, finals):
    got = {r["team"]: r["score"] for r in ratings.team_strength_pagerank(spark, ev).collect()}
    decided = [g for g in finals if g["home_points"] != g["visitor_points"]]
    teams = sorted({g["home_team"] for g in decided} | {g["visitor_team"] for g in decided})
    n = len(teams)
    idx = {t: i for i, t in enumerate(teams)}
    w = np.zeros((n, n))
    for g in decided:
        home_won = g["home_points"] > g["visitor_points"]
        loser, winner = (g["visitor_team"], g["home_team"]) if home_won else (g["home_team"], g["visitor_team"])
        w[idx[loser], idx[winner]] += 1
    p = np.array([w[i] / w[i].sum() if w[i].sum() else np.full(n, 1 / n) for i in range(n)])
    google = 0.85 * p + 0.15 / n
    vals, vecs = np.linalg.eig(google.T)
    s = np.real(vecs[:, np.argmax(np.real(vals))])
    s = s / s.sum()
    assert sum(got.values()) == pytest.approx(1.0)
    for t in teams:
        assert got[t] == pytest.approx(s[idx[t]], abs=1e-9)


def test_leagues_of_any_size_get_the_same_ratings(spark):
    """Made-up results of two groups of teams that never meet; one team never loses."""
    rng = np.random.default_rng(4)
    rows = []
    for g in range(60):
        home, visitor = rng.choice(6, 2, replace=False) + 6 * (g % 2)
        score = (int(rng.integers(80, 99)), 120 if home == 0 else int(rng.integers(80, 99)) if visitor else 70)
        for n, (side, team) in enumerate((("visitor", visitor), ("home", home))):
            rows.append({"game_id": f"g{g}", "eventid": n, "eventnum": n, "period": 4, f"{side}description": "Layup (2 PTS)",
                         "player1_team_nickname": f"t{team:02}", "score": f"{score[0]} - {score[1]}"})
    log = events_df(spark, rows)
    for rate, options in ((ratings.massey_team_ratings, {}), (ratings.team_strength_pagerank, {"damping": 0.3, "tol": 1e-9})):
        small, large = ({r[0]: tuple(r)[1:] for r in rate(spark, log, driver_teams=limit, **options).collect()} for limit in (1000, 0))
        assert len(small) == 12 and small.keys() == large.keys()
        for team, values in small.items():
            assert large[team] == pytest.approx(values, abs=1e-7)


def test_regression_matches_polyfit(ev):
    rows = [r.asDict() for r in games.last_score_per_period(ev).collect()]
    per_game = defaultdict(dict)
    for r in rows:
        if r["visitor_score"] is not None and r["home_score"] is not None:
            per_game[r["game_id"]][r["period"]] = r["visitor_score"] - r["home_score"]
    pairs = [(g[2], g[max(g)]) for g in per_game.values() if 2 in g]
    x = np.array([p[0] for p in pairs], dtype=float)
    y = np.array([p[1] for p in pairs], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - np.sum((y - (intercept + slope * x)) ** 2) / np.sum((y - y.mean()) ** 2)
    got = ratings.final_margin_regression(ev).collect()[0]
    assert got["games"] == len(pairs)
    assert got["slope"] == pytest.approx(slope) and got["intercept"] == pytest.approx(intercept)
    assert got["r2"] == pytest.approx(r2)


def test_approx_distinct_players_within_five_percent(ev):
    exact = defaultdict(set)
    for r in ev.select([f"player{n}_{c}" for n in (1, 2, 3) for c in ("id", "team_nickname")]).collect():
        for n in (1, 2, 3):
            pid, team = r[f"player{n}_id"], r[f"player{n}_team_nickname"]
            if pid and team:
                exact[team].add(pid)
                exact[None].add(pid)
    got = {r["team"]: r["approx_players"] for r in approx.approx_distinct_players(ev).collect()}
    assert set(got) == set(exact)
    for team, ids in exact.items():
        assert abs(got[team] - len(ids)) <= 0.05 * len(ids)


def test_quantiles_within_rank_error(ev):
    values = defaultdict(list)
    for r in season.final_score_sides(ev).collect():
        values[r["team"]].append(r["points"])
    for r in approx.approx_team_points_quantiles(ev).collect():
        pts = sorted(values[r["team"]])
        n = len(pts)
        assert r["games"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(pts) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_top_scorers_are_the_exact_top_ten(ev):
    totals = defaultdict(int)
    for r in players.player_game_points(ev).collect():
        totals[r["player_id"]] += r["points"]
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["player_id"], r["approx_total"]) for r in approx.approx_top_scorers(ev).collect()]
    assert sorted(got) == sorted(ranked)
