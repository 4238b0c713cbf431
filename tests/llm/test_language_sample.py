"""The training sample of the language network: bounded, repeatable, every language in it."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtlog.llm import language_id


def test_sample_holds_the_smallest_key_hashes_of_each_language(spark, monkeypatch):
    sampled = []
    monkeypatch.setattr(language_id, "train", lambda texts, labels: sampled.append(list(zip(texts, labels, strict=True))))
    rows = [(i, f"text {i}", "rare" if i % 50 == 0 else "common") for i in range(2000)]
    rows += [(None, "no key", "unnamed")] * 30 + [(5000, "...", "no letters"), (5001, None, "common"), (5002, "no label", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    language_id.train_on_sample(table, per_language=20, characters=8)
    language_id.train_on_sample(table.repartition(3), per_language=20, characters=8)
    hashes = {r[0]: r[1] for r in table.select("doc_id", F.xxhash64("doc_id")).collect()}
    expected = [("no key", "unnamed")] * 20
    for language in ("rare", "common"):
        named = sorted((hashes[key], text) for key, text, lang in rows if lang == language and text)
        expected += [(text[:8], language) for _, text in named[:20]]
    assert sampled == [sorted(expected)] * 2
