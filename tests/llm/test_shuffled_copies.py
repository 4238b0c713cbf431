"""Copies of a document are spread over their shard. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_copies_do_not_stay_together(spark):
    rows = [(i, "some words", "a") for i in range(800)] + [(1000 + i, "word " * 400, "b") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sharded = corpus_pipeline.shard(spark, corpus_pipeline.mix(spark, docs, ""), "")
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    order = [(r.shard, r.doc_id) for r in sharded.orderBy("shard", "slot").collect() if r.source == "a"]
    assert len(order) == 2400
    assert sum(a == b for a, b in zip(order, order[1:])) < 400
