"""Jobs that write files: staged subtotals, the event table, append and merge."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from conftest import data_dir
from rows import events_df

from courtlog import jobs
from courtlog.plans import analyses, staged
from courtlog.sources import event_table, feed, tables


def test_best_period_job_through_staged_text(spark, scratch_dir):
    folder = data_dir("sf0.001")
    result = jobs.best_period(spark, folder, scratch_dir)
    assert os.path.exists(os.path.join(scratch_dir, "subtotals", "_SUCCESS"))
    direct = analyses.best_period_per_team(feed.current_log(tables.read_event_lines(spark, folder)))
    expected = sorted(staged.best_period_sentences(direct).select("line").collect())
    assert sorted(result.collect()) == [tuple(r) for r in expected]
    # Part files are sorted by key within each file.
    for name in sorted(os.listdir(os.path.join(scratch_dir, "subtotals"))):
        if name.startswith("part-"):
            with open(os.path.join(scratch_dir, "subtotals", name), encoding="utf-8") as fh:
                keys = [line.split("\t")[0].encode() for line in fh.read().splitlines()]
            assert keys == sorted(keys)
    with pytest.raises(AnalysisException):
        jobs.best_period(spark, folder, scratch_dir)  # the output folders exist now


def test_top_scorer_job(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines = [r[0] for r in jobs.top_scorer(spark, folder, scratch_dir).collect()]
    top = analyses.top_scorer(feed.current_log(tables.read_event_lines(spark, folder))).collect()
    assert lines == [f"{top[0]['player_name']} has scored highest in the full tournament and the score is \t{top[0]['total_points']}"]


def test_create_event_table_refuses_to_overwrite(spark, scratch_dir):
    cols = event_table.create_event_table(spark, "courtlog_t", os.path.join(scratch_dir, "t"), replace=True)
    assert cols.count() == 27
    with pytest.raises(AnalysisException):
        event_table.create_event_table(spark, "courtlog_t", os.path.join(scratch_dir, "t2"))
    again = event_table.create_event_table(spark, "courtlog_t", os.path.join(scratch_dir, "t3"), replace=True)
    assert sorted(again.collect()) == sorted(cols.collect())


def test_loading_twice_appends_twice(spark, scratch_dir):
    folder = data_dir("sf0.001")
    event_table.create_event_table(spark, "courtlog_t", os.path.join(scratch_dir, "tbl"), table="loaded", replace=True)
    lines = tables.read_event_lines(spark, folder)
    first = event_table.load_events_append(spark, lines, "courtlog_t.loaded", os.path.join(scratch_dir, "rej"),
                                           os.path.join(scratch_dir, "stage1"))
    appended = sum(r["rows_appended"] for r in first.collect())
    assert spark.table("courtlog_t.loaded").count() == appended
    event_table.load_events_append(spark, lines, "courtlog_t.loaded", os.path.join(scratch_dir, "rej"),
                                   os.path.join(scratch_dir, "stage2"))
    assert spark.table("courtlog_t.loaded").count() == 2 * appended
    rejected = sum(r["rows_rejected"] for r in first.collect())
    assert spark.read.parquet(os.path.join(scratch_dir, "rej")).count() == 2 * rejected


def test_ingest_accounts_for_every_line(spark, scratch_dir):
    folder = data_dir("sf0.001")
    jobs.ingest(spark, folder, scratch_dir)
    lines = tables.read_event_lines(spark, folder)
    kinds = {r["kind"]: r["n"] for r in feed.parse_lines(feed.unique_lines(lines)).groupBy("kind").count().withColumnRenamed("count", "n").collect()}
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects")).count()
    assert rejects == kinds.get("field_count", 0) + kinds.get("bad_key", 0)
    assert spark.read.parquet(os.path.join(scratch_dir, "event_log")).count() == feed.current_log(lines).count()


def test_merge_in_place_is_idempotent(spark, scratch_dir):
    folder = data_dir("odd")
    log = feed.current_log(tables.read_event_lines(spark, folder))
    merged = event_table.merge_feed_into_events(tables.read_game_events(spark, folder), log).drop("origin")
    expected = Counter(map(tuple, merged.collect()))
    assert expected
    for _ in range(2):  # the second run merges into the first one's table
        jobs.merge(spark, folder, scratch_dir)
        assert Counter(map(tuple, spark.table("courtlog.merged_events").collect())) == expected


def test_merged_table_keeps_text_as_it_is(spark, scratch_dir):
    kept = events_df(spark, [{"eventid": 1, "eventnum": 1, "game_id": "G", "period": 1, "homedescription": "",
                              "visitordescription": " two\nlines, \"quoted\" ", "score": None}])
    event_table.replace_table_data(spark, kept, "courtlog_t", "kept", scratch_dir)
    assert spark.table("courtlog_t.kept").collect() == kept.collect()


def test_restarted_second_stages_and_text_report(spark, scratch_dir):
    folder = data_dir("sf0.01")
    jobs.restart_best_period(spark, folder, os.path.join(scratch_dir, "best"))
    written = spark.read.text(os.path.join(scratch_dir, "best")).count()
    assert written == staged.best_period_from_subtotals(tables.read_subtotal_lines(spark, folder)).count()
    jobs.restart_top_scorer(spark, folder, os.path.join(scratch_dir, "top"))
    assert os.path.exists(os.path.join(scratch_dir, "top", "_SUCCESS"))
    jobs.text_report(spark, folder, os.path.join(scratch_dir, "text"))
    lines = [r[0] for r in spark.read.text(os.path.join(scratch_dir, "text", "text")).collect()]
    assert any("has scored highest in the full tournament" in line for line in lines)
    with pytest.raises(AnalysisException):
        jobs.text_report(spark, folder, os.path.join(scratch_dir, "text"))


def test_season_job_parses_once_and_matches_the_reports(spark, scratch_dir):
    folder = data_dir("sf0.001")
    jobs.season(spark, folder, scratch_dir)
    log = feed.current_log(tables.read_event_lines(spark, folder))
    stored = spark.read.parquet(os.path.join(scratch_dir, "event_log"))
    assert stored.count() == log.count()
    for name, plan in jobs.LOG_REPORTS.items():
        written = spark.read.parquet(os.path.join(scratch_dir, name))
        direct = plan(log)
        assert written.columns == direct.columns, name
        assert sorted(written.collect()) == sorted(direct.collect()), name
    with pytest.raises(AnalysisException):
        jobs.season(spark, folder, scratch_dir)  # the log folder exists now


def test_season_answers_read_the_log_once(spark, scratch_dir):
    """Made-up plays, some without a team, period, text or score."""
    play = {"game_id": "G", "period": 1, "player1_id": 1, "player1_name": "Ann", "player1_team_nickname": "Owls"}
    rows = [play | {"visitordescription": "Ann (2 PTS)", "score": "2 - 0", "scoremargin": "-2"}, play | {"homedescription": "Bea (41 PTS)", "player1_id": 2, "player1_name": None},
            play | {"pctimestring": "0:00", "score": "2 - 41"}, play | {"scoremargin": "39", "player1_team_nickname": None}, play | {"score": "", "period": None},
            play | {"player2_id": 3}, play | {"game_id": None, "score": "5 - 5"}, play | {"game_id": None, "homedescription": "Cat (5 PTS)", "player1_team_nickname": None}]
    log_path, plays_path = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "plays")
    events_df(spark, [row | {"eventid": n, "eventnum": n} for n, row in enumerate(rows)]).write.parquet(log_path)
    log = spark.read.parquet(log_path)
    analyses.scored_plays(log).write.parquet(plays_path)
    answers = analyses.season_answers(log, spark.read.parquet(plays_path))
    scans = [line for line in answers._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
    assert len(scans) == 6 and sum(log_path in scan for scan in scans) == 1
    assert Counter(answers.collect()) == Counter(analyses.season_answers(log).collect())
