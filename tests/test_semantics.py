"""The season questions on a hand-written log whose answers are worked out by hand.

The log is made up for the tests: three games, a repeated 0:00 row, a team
name with a space, a side that never scores, an overtime period and a
period with no score.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rows import events_df

from courtlog.functions import loose_points, score_parts, strict_points
from courtlog.operators import top_k_with_ties
from courtlog.plans import analyses, events, flow, games, players, staged

COLUMNS = ("eventid", "eventnum", "game_id", "period", "pctimestring", "player1_id", "player1_name",
           "player1_team_nickname", "player2_id", "player2_team_nickname", "player3_id",
           "homedescription", "visitordescription", "score", "scoremargin")
LOG = [
    (95, 1, "G1", 1, "12:00", 11, "Ash", "Owls", 21, "Red Foxes", 12, "Jump Ball", None, None, None),
    (96, 2, "G1", 1, "5:00", 11, "Ash", "Owls", 0, None, 0, None, "Shot (20 PTS)", "20 - 0", "20"),
    (97, 3, "G1", 1, "0:00", 21, "Bo", "Red Foxes", 0, None, 0, "Shot (20 PTS)", None, "20 - 20", "TIE"),
    (98, 4, "G1", 1, "0:00", 0, None, None, 0, None, 0, None, None, "20 - 20", "TIE"),
    (99, 5, "G1", 2, "0:00", 11, "Ash", "Owls", 0, None, 0, None, "Shot (40 PTS)", "40 - 20", "20"),
    (100, 6, "G1", 3, "0:00", 21, "Bo", "Red Foxes", 0, None, 0, "Shot (39 PTS)", None, "40 - 39", "1"),
    (101, 7, "G1", 4, "0:00", 22, "Cy", "Red Foxes", 0, None, 0, "Shot (1 PTS)", None, "40 - 40", "TIE"),
    (102, 8, "G1", 5, "0:00", 22, "Cy", "Red Foxes", 0, None, 0, "Shot (4 PTS)", None, "40 - 43", "-3"),
    (201, 1, "G2", 1, "0:00", 21, "Bo", "Red Foxes", 0, None, 0, None, "Shot (1 PTS)", "1 - 0", "1"),
    (202, 2, "G2", 2, "0:00", 31, "Di", "Elks", 0, None, 0, "Shot (5 PTS)", None, "1 - 5", "-4"),
    (203, 3, "G2", 3, "6:00", 31, "Di", "Elks", 22, "Red Foxes", 0, "Turnover", "Steal", None, None),
    (204, 4, "G2", 4, "0:00", 31, "Di", "Elks", 0, None, 0, "Shot (10 PTS)", None, "1 - 10", "-9"),
    (301, 1, "G3", 1, "0:00", 12, "Em", "Owls", 0, None, 0, "Shot (2 PTS)", None, "0 - 2", "-2"),
]


@pytest.fixture()
def log(spark):
    return events.valid_events(events_df(spark, [dict(zip(COLUMNS, r)) for r in LOG]))


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_top_teams(log):
    got = rows(analyses.top_teams(log), "team_name", "total_score", "rank")
    assert sorted(got, key=lambda r: r[2]) == [("Red Foxes", 44, 1), ("Owls", 42, 2), ("Elks", 10, 3), (None, 0, 4)]
    assert len(got) == 4


def test_avg_points_per_period(log):
    got = dict(rows(analyses.avg_points_per_period(log), "quarter", "average_score"))
    assert got == {1: 14.33, 2: 12.5, 3: 19.0, 4: 3.0, 5: 3.0}


def test_top_scorer_tie_goes_to_smallest_name(log):
    assert rows(analyses.top_scorer(log), "player_name", "total_points") == [("Ash", 40)]


def test_high_scorer_share(log):
    assert rows(analyses.high_scorer_share(log), "total_players", "qualifying_players", "percentage") == [(5, 1, 20.0)]
    with_zero = analyses.high_scorer_share(log, count_placeholder=True)
    assert rows(with_zero, "total_players", "qualifying_players", "percentage") == [(6, 1, 16.67)]


def test_losses_per_team(log):
    assert rows(analyses.losses_per_team(log), "loser", "losses") == [("Owls", 1), ("Red Foxes", 1)]
    # As text, eventid 99 sorts after 100-102, so G1's last margin is +20.
    assert rows(analyses.losses_per_team(log, text_order=True), "loser", "losses") == [("Red Foxes", 2)]


def test_best_period_per_team(log):
    got = rows(analyses.best_period_per_team(log), "team", "period", "points")
    assert got == [("Elks", 2, 5), ("Owls", 1, 22), ("Red Foxes", 1, 21)]


def test_period_increments_add_up_to_final_scores(log):
    pts = games.period_points_per_game(log).groupBy("game_id").agg(
        F.sum("visitor_points").alias("v"), F.sum("home_points").alias("h")
    )
    finals = games.final_scores(log)
    joined = pts.join(finals, "game_id").collect()
    assert joined and all(r["v"] == r["visitor_points"] and r["h"] == r["home_points"] for r in joined)


def test_repartitioned_input_gives_the_same_answers(log):
    shuffled = log.repartition(7, "eventid")
    for plan in (analyses.top_teams, analyses.best_period_per_team, analyses.avg_points_per_period, analyses.losses_per_team):
        assert sorted(map(_key, plan(log).collect())) == sorted(map(_key, plan(shuffled).collect()))


def test_point_patterns(spark):
    df = spark.createDataFrame(
        [("a (2 PTS) b (9 PTS)", None), ("Shot 7 PTS", None), ("(3 PTS)", "(5 PTS)"), (None, "x pts"), ("x", None)],
        "homedescription string, visitordescription string",
    )
    got = [(r[0], r[1]) for r in df.select(loose_points(), strict_points()).collect()]
    assert got == [(2, 9), (7, None), (3, 5), (None, None), (None, None)]


def test_score_parts(spark):
    df = spark.createDataFrame([("10-8",), ("10 - 8",), ("x",), (None,), ("",)], "score string")
    v, h = score_parts("score")
    assert [tuple(r) for r in df.select(v, h).collect()] == [(10, 8), (10, 8), (None, None), (None, None), (None, None)]


def test_last_running_total_not_maximum(spark):
    base = dict(game_id="G", period=1, player1_id=7, player1_name="P", player1_team_nickname="T")
    log = events.valid_events(events_df(spark, [
        dict(base, eventid=1, eventnum=1, visitordescription="Shot (10 PTS)"),
        dict(base, eventid=2, eventnum=2, visitordescription="Shot (12 PTS)"),
        dict(base, eventid=3, eventnum=3, visitordescription="Shot (11 PTS)"),
        dict(base, eventid=4, eventnum=4, visitordescription="Shot PTS"),
    ]))
    assert rows(players.player_game_points(log), "player_id", "points") == [(7, 11)]


def test_ties_at_rank_k_give_more_rows(spark):
    df = spark.createDataFrame([(t, p) for t, p in zip("abcdefg", [9, 8, 7, 6, 5, 5, 4])], "team string, total bigint")
    assert sorted(r["team"] for r in top_k_with_ties(df, "total", 5).collect()) == list("abcdef")


def test_margins(spark):
    base = dict(period=4, player1_team_nickname="T")
    log = events.valid_events(events_df(spark, [
        dict(base, game_id="A", eventid=1, eventnum=1, visitordescription="V (2 PTS)", player1_team_nickname="Vis"),
        dict(base, game_id="A", eventid=2, eventnum=2, homedescription="H (2 PTS)", player1_team_nickname="Hom", scoremargin="0"),
        dict(base, game_id="B", eventid=1, eventnum=1, visitordescription="V (2 PTS)", player1_team_nickname="Vis"),
        dict(base, game_id="B", eventid=2, eventnum=2, homedescription="H (2 PTS)", player1_team_nickname="Hom", scoremargin="-2"),
        dict(base, game_id="B", eventid=3, eventnum=3, scoremargin="TIE"),
        dict(base, game_id="B", eventid=4, eventnum=4, scoremargin="+5"),
    ]))
    out = {r["game_id"]: (r["margin"], r["loser"], r["winner"]) for r in games.game_outcomes(log).collect()}
    assert out == {"A": (0, None, None), "B": (-2, "Vis", "Hom")}


def test_game_teams_pick_greatest_name_and_matchups_the_first(spark):
    base = dict(game_id="G", period=1)
    log = events.valid_events(events_df(spark, [
        dict(base, eventid=1, eventnum=1, homedescription="(2 PTS)", player1_team_nickname="Ants"),
        dict(base, eventid=2, eventnum=2, homedescription="(4 PTS)", player1_team_nickname="Bees"),
        dict(base, eventid=3, eventnum=3, visitordescription="(2 PTS)", player1_team_nickname="Cats"),
    ]))
    assert rows(games.game_teams(log), "home_team", "visitor_team") == [("Bees", "Cats")]
    assert rows(games.game_matchups(log), "visitor_team", "home_team") == [("Cats", "Ants")]


def test_empty_log(spark):
    empty = events_df(spark, [])
    assert rows(analyses.high_scorer_share(empty), "total_players", "qualifying_players", "percentage") == [(0, 0, None)]
    for plan in (analyses.top_teams, analyses.top_scorer, analyses.losses_per_team, analyses.best_period_per_team):
        assert plan(empty).count() == 0


def test_a_lowered_score_ends_a_run(spark):
    log = events_df(spark, [dict(game_id="g", period=1, eventnum=i, eventid=i, score=s) for i, s in enumerate(["5 - 0", "3 - 0", "10 - 0", "10 - 0", "12 - 0"])])
    assert {(r.side, r.longest_run) for r in flow.scoring_runs(log).collect()} == {("visitor", 9), ("home", 0)}


def test_a_team_named_twice_on_one_row_counts_once(spark):
    both = dict(game_id="g", period=1, player1_id=1, player1_name="A", player1_team_id=7, player2_id=2, player2_name="B", player2_team_id=7)
    log = events_df(spark, [dict(both, eventid=1, eventnum=1, player1_team_nickname="Old", player2_team_nickname="Old"),
                            dict(both, eventid=2, eventnum=2, player1_team_nickname="New", player2_team_nickname="New")])
    assert {tuple(r) for r in events.id_name_conflicts(log).collect()} == {("team", 7, "Old", 1), ("team", 7, "New", 1)}


def test_a_stolen_ball_belongs_to_the_team_that_lost_it(spark):
    log = events_df(spark, [
        dict(game_id="g", period=1, eventid=1, eventnum=1, homedescription="A 2' Layup (2 PTS)", player1_team_nickname="Home", score="0 - 2"),
        dict(game_id="g", period=1, eventid=2, eventnum=2, homedescription="B STEAL (1 STL)", visitordescription="C Bad Pass Turnover", player1_team_nickname="Guests"),
    ])
    assert [(r.team, r.side) for r in flow.possession_segmentation(log).orderBy("possession").collect()] == [("Home", "home"), ("Guests", "visitor")]


def test_the_share_is_told_in_three_lines(spark):
    share = spark.createDataFrame([(1200, 90, 7.5), (0, 0, None)], "total_players long, qualifying_players long, percentage double")
    assert [r.line for r in staged.share_lines(share).collect()] == [
        "Total Number of Players: 1200", "Players with 40 or more points: 90", "Percentage of Players with 40 or more points: 7.50%",
        "Total Number of Players: 0", "Players with 40 or more points: 0", None]


def test_subtotal_lines_are_sorted_by_key_bytes(spark, scratch_dir):
    rows = spark.createDataFrame([("A_1\t5",), ("A B_1\t7",), ("A_2\t1",)], "line string").coalesce(1)
    staged.write_lines(rows, f"{scratch_dir}/lines", ["line"])
    assert [r.value for r in spark.read.text(f"{scratch_dir}/lines").collect()] == ["A B_1\t7", "A_1\t5", "A_2\t1"]


def test_a_made_basket_ends_a_possession_but_its_free_throw_belongs_to_it(spark):
    play = lambda i, side, text, team, score=None: {"game_id": "g", "period": 1, "eventid": i, "eventnum": i, f"{side}description": text, "player1_team_nickname": team, "score": score}
    log = events_df(spark, [
        play(1, "home", "A Layup (2 PTS)", "Home", "0 - 2"), play(2, "home", "A Free Throw 1 of 1 (3 PTS)", "Home", "0 - 3"),
        play(3, "home", "B Dunk (2 PTS)", "Home", "0 - 5"), play(4, "visitor", "MISS C Layup", None), play(5, "home", "B REBOUND", "Home"),
        play(6, "visitor", "C Layup (2 PTS)", "Guests", "2 - 5")])
    found = flow.possession_segmentation(log).orderBy("possession").collect()
    assert [(r.team, r.plays, r.points) for r in found] == [("Home", 2, 3), ("Home", 1, 2), ("Guests", 1, 0), ("Home", 1, 0), ("Guests", 1, 2)]
