"""Short benchmark items are found word for word and only so. Texts are made up."""

from __future__ import annotations

from courtlog.llm import decontamination


def test_short_items_are_found_word_for_word(spark):
    words = "river stone lamp over quiet field seven birds".split()
    items = spark.createDataFrame([(n, " ".join(words[:n])) for n in range(1, 9)] + [(9, None)], "item_id long, text string")
    near = [*words[:3], "other", *words[4:]]
    docs = spark.createDataFrame([
        (1, "before " + " ".join(words).upper() + " after"), (2, " ".join(words[:6])), (3, "a b c " + " ".join(near)), (4, " ".join(words[:4])), (5, ""), (6, None),
    ], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in decontamination.benchmark_overlaps(docs, items).collect()}
    assert found == {(1, n, 1, n) for n in range(5, 9)} | {(2, 5, 0, 5), (2, 6, 0, 6)}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {3, 4, 5, 6}
