"""A row that is repeated with its key is one document. All texts are made up for the tests."""

from __future__ import annotations

from courtlog.llm import ngram_join


def test_one_row_of_each_key_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(1, text("a")), (1, text("a")), (2, text("a")), (3, text("b")), (4, text("c")), (4, text("c")), (5, None), (5, None), (6, text("d")), (6, text("e"))]
    kept = ngram_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6, 6]


def test_different_texts_under_one_key_are_linked_on_their_own(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(4, text("a")), (4, text("b")), (7, text("a") + " more"), (9, text("b") + " more"), (2, text("c"))]
    found = ngram_join.ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.n_links) for r in found) == [(2, 2, 0), (4, 4, 1), (4, 4, 1), (7, 4, 1), (9, 4, 1)]
