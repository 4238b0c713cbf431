"""Pairs just above and below the similarity bound, against all pairs. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from courtlog.llm import ngram_join


@pytest.mark.parametrize("percent", [40, 75, 90])
def test_links_equal_all_pairs_near_the_bound(spark, percent):
    rng = random.Random(percent)
    texts = []
    for family in range(40):
        base = [f"{family}w{rng.randint(0, 400)}" for _ in range(rng.choice([5, 7, 12, 30, 150]))]
        for _ in range(6):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                words[rng.randrange(len(words))] = f"x{rng.random()}"
            texts.append(words[rng.randint(0, len(words) // 8):len(words) - rng.randint(0, len(words) // 8)])
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in texts]
    linked = [{j for j, b in enumerate(sets) if j != i and 100 * len(a & b) >= percent * len(a | b)} for i, a in enumerate(sets)]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min([root[i], *(root[j] for j in linked[i])]) for i in range(len(sets))]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.component_id, r.n_links) for r in ngram_join.ngram_join(docs, percent=percent).collect()}
    assert found == {i: (root[i], len(linked[i])) for i in range(len(sets))}
