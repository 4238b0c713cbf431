"""Benchmark passages are found whichever of their words were replaced. All texts are made up for the tests."""

from __future__ import annotations

from itertools import combinations

from courtlog.llm import decontamination


def test_any_two_replaced_words_are_forgiven(spark):
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in (9, 10, 11, 12, 13)}
    cases = [(n, pair) for n in items for pair in combinations(range(n), 2)]
    rows = [((1 << 60) + at, " ".join(["before", *("new" if i in pair else w for i, w in enumerate(items[n])), "after"])) for at, (n, pair) in enumerate(cases)]
    rows += [(None, " ".join(items[13])), (1, " ".join(["a", "b", "c", *items[13][3:]]))]
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    expected = {((1 << 60) + at, n) for at, (n, _) in enumerate(cases) if n > 9} | {(None, 13)}
    assert {(r.doc_id, r.item_id) for r in found} == expected
