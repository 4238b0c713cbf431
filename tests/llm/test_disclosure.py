"""Personal data and the terms that give it away. All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from courtlog.llm import disclosure

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), n, m.end(), kind) for n, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def spans(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, start int")
    return {r.doc_id: r.spans for r in disclosure.private_spans(docs).collect()}


def test_personal_data_equals_a_plain_reading(spark):
    rng = random.Random(8)
    parts = ["1", "23", "456", "4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.1", "300.1.2.3", ".", "-", " ", "  ", "+", "+1 (017) 555-7713", "(", "@",
             "a", "é", "b.c", "x@y.zz", "_", "\n", "𝒳", "ann.lee@mail.example.com", "0255.01.1.9"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 3, 8, 40]))) for _ in range(1500)]
    texts += [None, "", "1 " * 60_000, "4" * 50_000, "a" * 2000, "a@b" + ".c" * 20_000, "a" * 50 + "@b.c_x@d.e", "x@y.zz 1.2.3.4 " * 3000]
    found = spans(spark, [*texts, "a" * 500_000])
    assert found[len(texts)] == []
    for i, text in enumerate(texts):
        assert [(s.start, s.end, s.kind) for s in found[i] if s.kind != "term"] == plain_spans(text), text[:200]


def corpus():
    """60 documents; "Quillon" and "harbourmaster" stand only near one address, "letter" near all, "the" everywhere."""
    texts = [f"the report number{i} of the day" for i in range(40)]
    texts += [f"the letter of Quillon, harbourmaster{'' if i % 2 else ' and friends'}, q.adams@mail.example.com came on day{i}. Later Quillon left" for i in range(5)]
    return texts + [f"the letter of person{i}, p{i}@mail.example.com" for i in range(15)]


def test_terms_near_one_address_only_are_found_in_the_whole_text(spark):
    texts = corpus()
    found = spans(spark, texts)
    marked = Counter((texts[i][s.start:s.end], s.action) for i, own in found.items() for s in own if s.kind == "term")
    assert marked["Quillon", "remove"] == 10 and marked["harbourmaster", "remove"] == 5
    assert not {"the", "letter", "of"} & {term for term, _ in marked}
    assert all(not found[i] for i in range(40))


def test_sanitised_texts(spark):
    texts = [*corpus(), None, "", "call +1 (017) 555-7713 or 10.0.0.1, not 1.2.3.400"]
    docs = spark.createDataFrame([(t, "kept", i) for i, t in enumerate(texts)], "text string, terms string, text_key int")
    rows = {r.text_key: r for r in disclosure.sanitise(docs).collect()}
    assert len(rows) == len(texts) and {r.terms for r in rows.values()} == {"kept"}
    assert rows[0].text == texts[0]
    assert "Quillon" not in rows[41].text and "harbourmaster" not in rows[41].text and "[EMAIL]" in rows[41].text and "the letter of" in rows[41].text
    assert rows[50].text == "the letter of person5, [EMAIL]"
    assert [rows[i].text for i in range(60, 63)] == [None, "", "call [PHONE] or [IP], not 1.2.3.400"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert disclosure.private_spans(docs).collect() == [] == disclosure.sanitise(docs).collect()
