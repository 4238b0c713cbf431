"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and chats here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtlog.llm import (decontamination, language_id, mixing, ngram_join, quality_rules, queries, rendezvous, token_counts,
                          token_files, tool_calls, warc)
from courtlog.llm.storage import file_system, new_folder
from courtlog.llm.word_hashes import text_slices

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# ``kept``, ``shard`` and ``mix_shard`` are names that operators add themselves.
SCHEMA = "doc_id long, text string, source string, kept string, shard string, mix_shard string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words)]


def sentences(words: list[str]) -> str:
    return "\n".join(" ".join(words[i:i + 12]) + "." for i in range(0, len(words), 12))


def texts() -> list[str | None]:
    base = prose(1, 120)
    near = [*base[:50], "other", *base[51:]]
    return [None, "", " \t\n", "One.", sentences(base), sentences(base), sentences(near), sentences(base).upper(),
            sentences(prose(2, 40)) * 4, "Été là\x0bœuvre  x " * 9, sentences(prose(3, 3000)), "a b c d", "a b c d",
            "word " * 60, "Home | News | Sport | Contact | About us\n" * 6, "x" * 5000, *(sentences(prose(s, 60)) for s in range(10, 40))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "b"][i % 4], "k", "s", "m") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_a_word_by_word_count(docs):
    for row in quality_rules.apply_quality_rules(docs).collect():
        words, lines = WORDS.findall(row.text or ""), [x for x in (row.text or "").split("\n") if WORDS.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        expected = (len(words), sum(map(len, words)), sum(len(re.findall(r"[#*$%&|<>]", w)) for w in words), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_bad_lines_go_and_prose_stays(spark):
    good = sentences(prose(5, 60))
    rows = [(1, good + "\nHome | News | Sport | Contact\nLicensed under the Apache License, Version 2.0."), (2, "buy!!! now### " * 30 + "\nA word."), (3, good)]
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].kept, found[1].clean_text) == (True, good)
    assert not found[2].kept
    assert (found[3].kept, found[3].clean_text, found[3].words_lost) == (True, good, 0)


def test_near_duplicates_match_all_pairs(docs):
    fold = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for i, text in enumerate(texts()):
        words = WORDS.findall((text or "").translate(fold))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = {i: {j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])} for i in sets}
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in linked[i])]) for i in sets}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_join.ngram_join(docs).collect()}
    assert found == {i: (len(sets[i]), root[i], len(linked[i])) for i in sets}


def test_overlaps_add_up_over_fragments(monkeypatch):
    monkeypatch.setattr(ngram_join, "FRAGMENT_COLUMNS", 7)
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 90, n)).astype(np.uint64) for n in (0, 1, 30, 80, 60)]
    assert ngram_join.overlaps(sets, sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_leaks_are_found_despite_replaced_words(spark):
    item = prose(7, 30)
    changed = [*item[:6], "new", *item[7:15], "new", *item[16:]]
    rows = [(1, " ".join([*prose(8, 50), *item, *prose(9, 20)])), (2, " ".join([*prose(11, 5), *changed])), (3, " ".join(item).upper()),
            (4, " ".join(prose(12, 400))), (5, " ".join([*prose(13, 30), *item[:6], *prose(14, 30)])), (6, None), (7, ""), (1, " ".join(item))]
    items = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(table, items).collect()} == {(1, 9), (2, 9), (3, 9)}
    assert {r.doc_id for r in decontamination.remove_contaminated(table, items).collect()} == {4, 5, 6, 7}
    assert decontamination.benchmark_overlaps(table, items.where("false")).count() == 0


def test_targets_share_all_words_below_the_caps(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 2000, "d": 0}
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights, caps = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {s: 3.0 * n for s, n in sizes.items()}
    targets, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_:
        left = sum(sizes.values()) - sum(targets[s] for s in sizes if s not in open_)
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > caps[s]}
        targets |= {s: caps[s] for s in over} if over else share
        open_ = open_ - over if over else set()
    assert {r.source: pytest.approx(r.target) for r in rows} == targets


def test_mix_takes_whole_documents_in_disjoint_blocks(docs, empty):
    planned = {r.id: r for r in mixing.plan_mix(docs).collect()}
    mixed = mixing.mix_sources(docs, shards=5).collect()
    assert Counter(r.doc_id for r in mixed) == Counter({i: r.copies for i, r in planned.items() if r.copies})
    assert all(r.copies <= 3 for r in planned.values()) and {r.mix_shard for r in mixed} <= set(range(5))
    assert mixing.mix_sources(empty).count() == 0


def test_the_mix_report_counts_what_was_dealt(spark, docs, monkeypatch, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    expected = {r.id: r.copies for r in mixing.plan_mix(docs).collect()}
    rows = queries.source_mix(spark, scratch_dir).collect()
    assert {r.doc_id: r.copies for r in rows} == expected and all(r.taken == r.size * r.copies for r in rows)
    deal = mixing.split_blocks
    monkeypatch.setattr(mixing, "split_blocks", lambda *given: deal(*given).where("shard > 7"))
    fewer = queries.source_mix(spark, scratch_dir).collect()
    assert len(fewer) == len(rows) and 0 < sum(r.taken for r in fewer) < sum(r.taken for r in rows)


def test_a_new_shard_takes_rows_only_into_itself(docs):
    sharded = rendezvous.assign_shards(rendezvous.assign_shards(docs, "doc_id", [1, 2, 0, 1]), "doc_id", [1, 2, 0, 1, 1], "grown")
    rows = rendezvous.number_within_shards(sharded, "shard", "doc_id").collect()
    assert all(r.grown in (r.shard, 4) and r.shard != 2 for r in rows)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


ODD = ["it's 're're'rest 'll", "don't  you\n\n\nsay", "x<|endoftext|>y <|endoftext|>", "   é", "日本語 テキスト 123abc", "a\t\tb  ", "\r\n\r\n 1.5%", "👩‍👩‍👧 ok"]


def test_prefix_counts_are_those_of_cut_texts():
    library, counter = Tokenizer.from_file(TOKENIZER), token_counts.PrefixCounter(TOKENIZER)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for first, content, offsets in text_slices(pa.array(ODD), 64):
        counts, totals, _ = counter.prefix_counts(content, offsets)
        for i, total in enumerate(totals.tolist()):
            text = ODD[first + i]
            assert total == count(text)
            if "<|" not in text:
                assert [counts[offsets[i] + len(text[:n].encode()) - 1] for n in range(1, len(text) + 1)] == [count(text[:n]) for n in range(1, len(text) + 1)]


def test_stored_prefixes_answer_budgets(docs):
    library = Tokenizer.from_file(TOKENIZER)
    counted = token_counts.count_tokens(docs, TOKENIZER, limit=50, keep_prefixes=True).withColumn("again", token_counts.tokens_at(F.col("prefix_tokens"), F.col("chars_in_limit")))
    for row in counted.collect():
        text = texts()[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text).ids) and row.n_bytes == len(text.encode())
        assert row.again == len(library.encode(text[:row.chars_in_limit]).ids) <= 50


def test_token_files_round_trip(spark, docs, empty):
    files, dictionary = token_files.write_token_files(docs, new_folder(spark, "tokens"), TOKENIZER)
    library, at = Tokenizer.from_file(TOKENIZER), 0
    rows = {r.key: r for r in token_files.read_token_files(files, dictionary).collect()}
    for i, text in enumerate(texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids, rows[i].ids_crc32) == (at, len(ids), ids, zlib.crc32(np.array(ids, "<u4")))
        at += len(ids)
    first = files.orderBy("first_key").first()
    assert token_files.read_document(first.path, dictionary, first.first_key).tolist() == rows[first.first_key].ids
    assert token_files.read_token_files(*token_files.write_token_files(empty, new_folder(spark, "tokens"), TOKENIZER)).count() == 0


def test_archives_round_trip_and_each_record_is_its_own_member(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://b.example/x y", "<p>é</p>"), (4, "u", ""), (5, "u", "z\r\n\r\n" * 400_000)]
    whole = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), new_folder(spark, "warc"))
    seekable = warc.normalise_archives(whole, new_folder(spark, "warc"))
    rows = {r.page_id: r for r in warc.read_archives(seekable).collect()}
    first = {}
    for page, _, html in pages:
        payload = (html or "").encode()
        origin = first.setdefault(payload, page)
        row = rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if origin == page else ("revisit", origin))
        assert row.payload == (payload if origin == page else None)
    read = lambda path: (lambda fs, p: fs.open_input_file(p).read())(*file_system(path))
    assert sorted(gzip.decompress(read(r.path)) for r in whole.collect()) == sorted(gzip.decompress(read(r.path)) for r in seekable.collect())


def test_network_gradients_and_held_out_accuracy(spark):
    net = language_id.new_network(["a", "b"], 3, 1)
    for name in ("bytes", "state", "out", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    batch, labels, used = np.array([[1, 2], [2, 3], [1, 1]], np.uint8), np.array([0, 1]), np.ones((3, 2))
    _, found = language_id.gradients(net, batch, labels, used)
    for weight, gradient in zip(net.weights, found, strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-2
        more = language_id.gradients(net, batch, labels, used)[0]
        weight[at] -= 2e-2
        assert (more - language_id.gradients(net, batch, labels, used)[0]) / 2e-2 == pytest.approx(gradient[at], rel=1e-2, abs=1e-4)
        weight[at] += 1e-2
    words = {"x": "ka to mi su ne ro".split(), "y": "schau welt grund pfad".split()}
    make = lambda label, seed: " ".join(random.Random(seed).choices(words[label], k=30))
    rows = [(i, make("xy"[i % 2], i), "xy"[i % 2]) for i in range(200)]
    table = spark.createDataFrame([*rows, (900, None, "x"), (901, "12 34", None)], "doc_id long, text string, lang string")
    trained = language_id.train_on_sample(table.where("doc_id < 100"), steps=120)
    guesses = {r.doc_id: r for r in language_id.predict_language(table, trained).collect()}
    assert np.mean([guesses[i].lang_pred == lang for i, _, lang in rows[100:]]) > 0.95
    assert guesses[900].lang_pred == guesses[901].lang_pred == "und"


def test_tool_calls_are_linked_checked_and_ordered(spark):
    call = lambda name, arguments, tool="add": [(name, tool, arguments)]
    rows = [("c", 1, "", call("k1", '{"b": 2, "a": {"$result": "k2"}}'), None), ("c", 2, "", call("k2", '{"a":1}'), None), ("c", 3, "5", None, "k2"),
            ("c", 4, "", call("k1", "{}"), None), ("c", 5, "lost", None, "k9"), ("d", 1, "", call("k2", "oops"), None),
            ("e", 1, "", call("p", '{"a":{"$result":"q"}}'), None), ("e", 2, "", call("q", '{"a":{"$result":"p"}}', "none"), None), ("e", 3, None, call(None, "{}"), None)]
    table = spark.createDataFrame(rows, "conversation string, turn long, text string, calls array<struct<id string, name string, arguments string>>, call_id string")
    schema = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"type": "integer"}}}}
    found = {(r.conversation, r.call_id, r.turn): r for r in tool_calls.link_tool_calls(table, schema).collect()}
    assert {k: r.status for k, r in found.items()} == {
        ("c", "k1", 1): "unanswered", ("c", "k2", 2): "answered", ("c", "k1", 4): "repeated", ("c", "k9", 5): "no call",
        ("d", "k2", 1): "unanswered", ("e", "p", 1): "unanswered", ("e", "q", 2): "unanswered", ("e", None, 3): "unanswered"}
    assert found["c", "k2", 2].record == '{"call":{"arguments":{"a":1},"id":"k2","name":"add"},"result":"5"}'
    assert found["c", "k1", 1].place > found["c", "k2", 2].place
    assert found["e", "p", 1].place is None and found["e", "q", 2].errors == ["name: unknown tool"]
    assert found["d", "k2", 1].errors == ["arguments: not JSON"] and found["c", "k1", 4].errors == ["arguments.a: missing"]


def test_empty_tables_give_empty_results(spark, empty):
    assert quality_rules.apply_quality_rules(empty).count() == 0
    assert ngram_join.ngram_join(empty).count() == 0
    assert token_counts.count_tokens(empty, TOKENIZER).count() == 0
    assert language_id.train_on_sample(empty.withColumn("lang", F.lit("x"))) is None
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.normalise_archives(warc.write_archives(pages, new_folder(spark, "w")), new_folder(spark, "w"))).count() == 0
