"""The event table by game day: a merge leaves other days alone. The games are made up for the test."""

from __future__ import annotations

import os
import uuid

from rows import events_df

from courtlog.sources.event_store import create_event_store, merge_by_day
from courtlog.sources.schema import EVENT_SCHEMA


def files_by_day(spark, table):
    rows = spark.table(table).selectExpr("game_day", "_metadata.file_path").distinct().collect()
    return {day: {(r.file_path, os.stat(r.file_path.removeprefix("file:")).st_mtime_ns) for r in rows if r.game_day == day} for day in {r.game_day for r in rows}}


def test_only_changed_days_get_new_files(spark, scratch_dir):
    event = lambda game, num, text: {"game_id": game, "eventid": num, "eventnum": num, "period": 1, "homedescription": text}
    events = events_df(spark, [event("a", 1, "x"), event("a", 1, "x"), event("a", 2, "y"), event("b", 1, "x"), event("c", 1, None), event("", 1, "bad")])
    schedule = spark.createDataFrame([("a", "2026-01-02"), ("b", "2026-01-03"), ("d", "2026-01-04")], "game_id string, day string").selectExpr("game_id", "cast(day AS date) AS game_date")
    spark.sql("CREATE DATABASE IF NOT EXISTS courtlog")
    table = f"courtlog.store_{uuid.uuid4().hex}"
    create_event_store(spark, table, events, schedule, scratch_dir)
    before = files_by_day(spark, table)
    assert set(before) == {"2026-01-02", "2026-01-03", "none"}

    log = events_df(spark, [event("a", 2, "y"), event("b", 1, "new"), event("b", 2, "more"), event("c", 1, None), event("d", 1, "x")])
    found = {tuple(r) for r in merge_by_day(spark, table, log, schedule, scratch_dir).collect()}
    assert found == {("2026-01-02", 1, 2, 0, 0, False), ("2026-01-03", 1, 2, 1, 1, True), ("2026-01-04", 1, 1, 1, 0, True), ("none", 1, 1, 0, 0, False)}
    after = files_by_day(spark, table)
    assert after["2026-01-02"] == before["2026-01-02"] and after["none"] == before["none"] and after["2026-01-03"] != before["2026-01-03"]

    moved = schedule.selectExpr("game_id", "date_add(game_date, 9) AS game_date")
    assert merge_by_day(spark, table, log, moved, scratch_dir).where("rewritten").count() == 0
    assert files_by_day(spark, table) == after
    assert spark.table(table).count() == 6


def test_a_merge_works_out_the_log_once(spark, scratch_dir):
    rows = [{"game_id": "a", "eventid": n, "eventnum": n, "period": 1} for n in (1, 2, 3)]
    schedule = spark.createDataFrame([("a", "2026-01-02")], "game_id string, day string").selectExpr("game_id", "cast(day AS date) AS game_date")
    spark.sql("CREATE DATABASE IF NOT EXISTS courtlog")
    table = f"courtlog.store_{uuid.uuid4().hex}"
    create_event_store(spark, table, events_df(spark, rows[:1]), schedule, scratch_dir)
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row

    log = spark.createDataFrame(events_df(spark, rows).rdd.map(count), EVENT_SCHEMA)
    assert [(r.new_events, r.changed_events) for r in merge_by_day(spark, table, log, schedule, scratch_dir).collect()] == [(2, 0)]
    assert seen.value == len(rows)
