"""Feed files on disk round-trip into the line layout; the share renders as a sentence.

The feed lines written here are made up for the test.
"""

from __future__ import annotations

import os

from rows import HEADER, event_line

from courtlog import jobs
from courtlog.plans import analyses, staged
from courtlog.sources import feed, feed_folder
from courtlog.sources.schema import EVENT_NAMES
from courtlog.sources.text_files import read_feed_files


def test_files_become_numbered_lines(spark, scratch_dir):
    day = os.path.join(scratch_dir, "feed", "2026", "01", "02")
    os.makedirs(day)
    good = event_line(eventid="3", eventnum="1", game_id="G7", homedescription='"Shot, long (3 PTS)"', period="1", score="0 - 3")
    with open(os.path.join(day, "pbp_1.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("pbp export 2026-01-02\r\n" + HEADER + "\r\n" + good + "\r\n")
    lines = read_feed_files(spark, os.path.join(scratch_dir, "feed"), relative_to=scratch_dir).orderBy("line_no").collect()
    assert [(r["source_file"], r["line_no"]) for r in lines] == [("feed/2026/01/02/pbp_1.csv", n) for n in (1, 2, 3)]
    assert lines[0]["received_at"] < lines[1]["received_at"] < lines[2]["received_at"]
    log = feed.current_log(read_feed_files(spark, os.path.join(scratch_dir, "feed"))).collect()
    assert len(log) == 1 and log[0]["homedescription"] == "Shot, long (3 PTS)" and log[0]["line_no"] == 3


def test_share_sentence(spark):
    share = spark.createDataFrame([(371, 2, 0.54)], "total_players bigint, qualifying_players bigint, percentage double")
    line = staged.share_sentence(share).collect()[0]["line"]
    assert line == "2 of 371 players scored 40 points in a game: 0.54%"


def test_files_load_by_their_own_headers(spark, scratch_dir):
    files = {
        "reordered.csv": ["export of today", "Game_ID, SCORE,eventnum,EVENTID,weather", 'G1,"2 - 0",1,10,dry',
                          "GAME_ID,score,EVENTNUM,eventid,weather", "", "G1,2 - 3,2,11.0", "G1,,x,12,wet"],
        "no_header.csv": ["G2,1,2,3"],
    }
    os.makedirs(os.path.join(scratch_dir, "in", "day"))
    for name, lines in files.items():
        with open(os.path.join(scratch_dir, "in", "day", name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines))
    out = os.path.join(scratch_dir, "out")
    jobs.load_files(spark, os.path.join(scratch_dir, "in"), out)
    loaded = spark.read.parquet(out)
    events = loaded.where("kind = 'event'").select("eventid", "eventnum", "game_id", "score", "period").collect()
    assert events == [(10, 1, "G1", "2 - 0", None)]
    rejects = {tuple(r) for r in loaded.where("kind <> 'event'").select("line", "kind").collect()}
    assert rejects == {("export of today", "field_count"), ("G1,2 - 3,2,11.0", "field_count"),
                       ("G1,,x,12,wet", "bad_key"), ("G2,1,2,3", "no_header")}


def test_the_season_is_answered_from_the_files_that_arrived_last(spark, scratch_dir):
    shot = lambda num, points, score: event_line(eventid=str(num), eventnum=str(num), game_id="G", period="1", pctimestring="0:00", score=score, player1_id="7",
                                                 player1_name="Ann", player1_team_nickname="Hens", homedescription=f"Ann Layup ({points} PTS)")
    os.makedirs(os.path.join(scratch_dir, "in"))
    for name, lines in {"first.csv": [HEADER, shot(1, 2, "0 - 2"), shot(2, 41, "0 - 41")], "fix.csv": [HEADER, shot(2, 9, "0 - 9"), shot(2, 44, "0 - 44")]}.items():
        with open(os.path.join(scratch_dir, "in", name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines))
    for name, second in {"first.csv": 1000, "fix.csv": 2000}.items():
        os.utime(os.path.join(scratch_dir, "in", name), (second, second))
    out = os.path.join(scratch_dir, "out")
    jobs.season_from_files(spark, os.path.join(scratch_dir, "in"), out)
    lines = {tuple(r.value.split("\t")) for r in spark.read.text(os.path.join(out, "answers")).collect()}
    assert ("top_scorer", "Ann", "", "44.0") in lines and ("high_scorers", "", "", "100.0") in lines
    assert spark.read.parquet(os.path.join(out, "event_log")).count() == 2


def test_column_names_are_looked_up_once_per_file(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + event_line(eventid="1", eventnum="1", game_id="G"))
    parsed = feed_folder.parse_by_header(feed_folder.read_text_lines(spark, scratch_dir))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("array_position(") <= len(EVENT_NAMES)


def test_season_answers_are_worked_out_once(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "in"))
    with open(os.path.join(scratch_dir, "in", "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + event_line(eventid="1", eventnum="1", game_id="G", period="1", score="0 - 2", pctimestring="0:00"))
    answers = jobs.answer_files(spark, os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out"))
    assert answers.count() > 0
    assert all("/out/answer_table/" in path for path in answers.inputFiles())
