"""Ranked search against a plain version that scores every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from courtlog.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return Counter(TERM.findall(lower))


def scored_one_by_one(docs, items, top):
    counted = [(key, terms(text)) for key, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    length = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    queries = {}
    for item, text in set(items):
        queries.setdefault(item, Counter()).update(terms(text))
    out = set()
    for item, asked in queries.items():
        scores = []
        for key, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // length if length else 0
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, times in asked.items() if t in c)
            if score > 0:
                scores.append((-score, key is None, key))
        out |= {(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)}
    return out


def found(spark, docs, items, top):
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, item_id string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    rows = [tuple(r) for r in lexical_search.search(table, asked, top=top).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_scoring_every_document(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(150)] + ["É", "straße", "UPPER", "Upper"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 3, 20, 60]))) for i in range(400)]
    docs += [(500 + i, docs[3][1]) for i in range(9)] + [(None, docs[3][1]), (3, docs[3][1]), (600, None), (601, ""), (602, " .,; ")]
    docs.append((603, text(30_000)))
    items = [(i, text(rng.choice([1, 5, 40]))) for i in range(12)] + [(20, docs[3][1])] * 2
    items += [(21, None), (22, ""), (23, "unknown"), (None, "w1 w2"), (24, "w1"), (24, "w5 w5"), (25, " ".join(words))]
    assert found(spark, docs, items, 7) == scored_one_by_one(docs, items, 7)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")], 5) == set()
    assert found(spark, [(1, "a b")], [], 5) == set()
    assert found(spark, [(1, None)], [(1, "a b")], 5) == set()
    assert found(spark, [(1, "a"), (2, "b")], [(1, "A")], 5) == {(1, 1, 1, scored_one_by_one([(1, "a"), (2, "b")], [(1, "A")], 5).pop()[3])}
