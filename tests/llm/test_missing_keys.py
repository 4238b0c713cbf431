"""Rows with a NULL key go through every operator. All texts and pages are made up for the tests."""

from __future__ import annotations

from collections import Counter

from courtlog.llm import ngram_join, token_files, warc
from courtlog.llm.storage import new_folder

TEXT = " ".join(f"word{i}" for i in range(30))
ROWS = [(None, TEXT), (None, TEXT), (None, None), (0, TEXT), (2, TEXT), (3, "another text")]


def test_near_duplicates_leave_them_unlinked(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = Counter(map(tuple, ngram_join.ngram_join(docs).collect()))
    assert found == Counter([(None, 26, None, 0), (None, 26, None, 0), (None, 0, None, 0), (0, 26, 0, 1), (2, 26, 0, 1), (3, 1, 3, 0)])
    kept = ngram_join.keep_one_of_each_group(docs).collect()
    assert Counter(r.doc_id for r in kept) == {None: 3, 0: 1, 3: 1}


def test_token_files_give_them_back(spark):
    files, dictionary = token_files.write_token_files(spark.createDataFrame(ROWS, "doc_id long, text string"), new_folder(spark, "tokens"))
    rows = token_files.read_token_files(files, dictionary).collect()
    assert Counter(r.key for r in rows) == {None: 3, 0: 1, 2: 1, 3: 1}
    assert Counter(r.n_tokens for r in rows if r.key is None)[next(r.n_tokens for r in rows if r.key == 0)] == 2


def test_archives_give_them_back(spark):
    pages = spark.createDataFrame([(i, "u", t) for i, t in [*ROWS, (None, "alone")]], "page_id long, url string, html string")
    whole = warc.write_archives(pages, new_folder(spark, "warc"))
    rows = warc.read_archives(warc.normalise_archives(whole, new_folder(spark, "warc"))).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in rows) == {
        (None, "revisit", 0): 2, (None, "response", None): 2, (0, "response", None): 1, (2, "revisit", 0): 1, (3, "response", None): 1}
