"""The generic operators on tiny made-up tables."""

from __future__ import annotations

from courtlog.operators import (
    argmax_label,
    distinct_across_columns,
    earliest_per_key,
    latest_per_key,
    latest_rows,
    running_to_increment,
    unpivot_sides,
)


def test_latest_and_earliest_per_key(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 3, 30), ("a", 2, 20), ("b", 5, None)], "k string, t int, v int")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"], ["v"]).collect()) == [("a", 30), ("b", None)]
    assert sorted(tuple(r) for r in earliest_per_key(df, ["k"], ["t"], ["v"]).collect()) == [("a", 10), ("b", None)]


def test_latest_rows_orders_left_to_right_with_null_lowest(spark):
    df = spark.createDataFrame(
        [("a", 1, "x", 1), ("a", 1, "y", 0), ("a", 1, None, 9), ("b", 2, "z", 1)], "k string, t int, f string, n int"
    )
    got = sorted(tuple(r) for r in latest_rows(df, ["k"], ["t", "f"]).collect())
    assert got == [("a", 1, "y", 0), ("b", 2, "z", 1)]


def test_running_to_increment_keeps_null_and_starts_from_zero(spark):
    df = spark.createDataFrame([("g", 1, 10), ("g", 2, None), ("g", 3, 25), ("h", 1, 4)], "g string, p int, s int")
    out = running_to_increment(df, ["g"], ["p"], {"s": "d"}).select("g", "p", "d").collect()
    got = sorted((tuple(r) for r in out), key=lambda r: (r[0], r[1]))
    assert got == [("g", 1, 10), ("g", 2, None), ("g", 3, None), ("h", 1, 4)]


def test_argmax_label_earliest_on_ties(spark):
    df = spark.createDataFrame([("t", 1, 5), ("t", 2, 7), ("t", 4, 7), ("u", 3, None)], "team string, q int, pts bigint")
    assert [tuple(r) for r in argmax_label(df, ["team"], "q", "pts").collect()] == [("t", 2, 7)]


def test_unpivot_and_distinct_across_columns(spark):
    df = spark.createDataFrame([("g", "A", 3, "B", 4), ("h", None, 1, "A", 2)], "g string, a string, x int, b string, y int")
    out = unpivot_sides(df, ["g"], [("a", "x"), ("b", "y")], ("team", "pts")).collect()
    sides = sorted(tuple(r) for r in out if r["team"] is not None)
    assert sides == [("g", "A", 3), ("g", "B", 4), ("h", "A", 2)]
    ids = spark.createDataFrame([(1, None, 2), (2, 3, None)], "p1 int, p2 int, p3 int")
    assert sorted(r[0] for r in distinct_across_columns(ids, ["p1", "p2", "p3"], "id").collect()) == [1, 2, 3]
