"""Removal of personal data, and of the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. Each distinct value is an entity to protect. A term that stands
near an entity again and again, and seldom elsewhere, tells a reader which
entity was there even when the value itself is gone. How much it tells is
measured over the whole corpus: the pointwise mutual information of term and
entity, as a share of the entity's own information content. From one share on
a term is replaced by its class, from a higher one on it is removed.

All steps are column expressions and SQL aggregates. Only the documents that
hold personal data keep their text beyond the first scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.llm.columns import scoped
from courtlog.llm.storage import stored

GENERALISE_FROM = 0.5
REMOVE_FROM = 0.8
LEAST_TOGETHER = 3
CONTEXT_CHARS = 100
FOLD = 256

# The loops are possessive, so that a long run of characters takes neither stack nor repeated attempts.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TERM = r"\p{L}[\p{L}\p{M}\p{N}]++"
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, 1).cast("int") * (2 - at % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_card(value: Column) -> Column:
    return scoped(_digits(value), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(False))


# Kind, a cheap test of the text, the pattern, the test of a match, and the value that spellings have in common.
KINDS: list[tuple[str, Callable, str, Callable, Callable]] = [
    ("email", lambda t: F.contains(t, F.lit("@")), EMAIL, lambda v: F.lit(True), F.lower),
    ("ip", lambda t: F.contains(t, F.lit(".")), IP, lambda v: v.rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$"), lambda v: v),
    ("card", lambda t: F.lit(True), CARD, _is_card, _digits),
    ("phone", lambda t: F.contains(t, F.lit("+")), PHONE, lambda v: F.length(_digits(v)).between(9, 15), _digits),
]
NO_MATCHES = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def located(text: Column, pattern: str, context: int = 0) -> Column:
    """All matches of a pattern: where they start and end in code points, and up to ``context`` characters on both sides."""
    def places(found: Column) -> Column:
        return scoped(F.split(text, pattern, -1), lambda gaps: scoped(
            F.transform(found, lambda value, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(value).alias("size"))),
            lambda steps: F.zip_with(_running_starts(steps), F.sequence(F.lit(0), F.size(found) - 1), lambda start, i: F.struct(
                start.alias("start"), (start + F.length(F.get(found, i))).alias("end"), F.get(found, i).alias("value"),
                F.right(F.get(gaps, i), F.lit(context)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(context)).alias("after")))))
    return scoped(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, places(found)).otherwise(F.array().cast(NO_MATCHES)))


def _running_starts(steps: Column) -> Column:
    """Start of each match from the lengths of gaps and matches, summed in runs: a growing array is copied at every step."""
    def fold(run: Column) -> Column:
        empty = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(run, empty, lambda total, step: F.struct(
            (total["end"] + step["gap"] + step["size"]).alias("end"), F.array_append(total["starts"], total["end"] + step["gap"]).alias("starts")))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / FOLD).cast("int")), lambda i: fold(F.slice(steps, i * FOLD + 1, FOLD)))
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<array<int>>").alias("starts"))
    return F.flatten(F.aggregate(runs, nothing, lambda total, run: F.struct(
        (total["end"] + run["end"]).alias("end"),
        F.array_append(total["starts"], F.transform(run["starts"], lambda s: s + total["end"])).alias("starts")))["starts"])


def personal_data(text: Column) -> Column:
    """The personal data of a text, as an array of kind (its place in ``KINDS``), start, end, entity, before and after."""
    def of_kind(number: int, likely: Callable, pattern: str, valid: Callable, entity: Callable) -> Column:
        found = F.when(likely(text), located(text, pattern, CONTEXT_CHARS)).otherwise(F.array().cast(NO_MATCHES))
        return F.transform(F.filter(found, lambda m: valid(m["value"])), lambda m: F.struct(
            F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            F.concat(F.lit(f"{number}:"), entity(m["value"])).alias("entity"), m["before"].alias("before"), m["after"].alias("after")))
    return F.concat(*[of_kind(i, *kind[1:]) for i, kind in enumerate(KINDS)])


def _near_terms(mention: Column) -> Column:
    """Terms around a mention; one that the context's edge may have cut is left out."""
    full = lambda side: F.length(side) == CONTEXT_CHARS
    before = F.when(full(mention["before"]), F.regexp_replace(mention["before"], r"^[\p{L}\p{M}\p{N}]+", "")).otherwise(mention["before"])
    after = F.when(full(mention["after"]), F.regexp_replace(mention["after"], r"[\p{L}\p{M}\p{N}]+$", "")).otherwise(mention["after"])
    return F.regexp_extract_all(F.lower(F.concat(before, F.lit(" "), after)), F.lit(TERM), F.lit(0))


def revealing_terms(texts: DataFrame, marked: DataFrame) -> DataFrame:
    """(entity, term, share): terms that stand near an entity in three documents or more and give away much of it.

    ``texts`` has the column ``text`` of all documents; ``marked`` the column
    ``mentions`` of those with personal data.
    """
    n = texts.count()
    entities = marked.select(F.explode(F.array_distinct(F.transform("mentions", lambda m: m["entity"]))).alias("entity")) \
        .groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    together = _near(marked, []).groupBy("entity", "term") \
        .agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= LEAST_TOGETHER)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    terms = texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    information = -F.log(F.col("n_entity") / F.lit(float(n)))
    mutual = F.log(F.col("n_both") * F.lit(float(n)) / (F.col("n_entity") * F.col("n_term")))
    return stored(together, "entity-terms").join(entities, "entity").join(terms, "term").where(F.col("n_entity") < n) \
        .select("entity", "term", (mutual / information).alias("share")).where(F.col("share") >= GENERALISE_FROM)


def _near(marked: DataFrame, keep: list[str]) -> DataFrame:
    """Each pair of an entity and a term near it, once per document, beside the columns ``keep``."""
    # Pairs are joined into strings, whose repeats Spark finds by hash; it compares structs one by one.
    pairs = F.array_distinct(F.flatten(F.transform("mentions", lambda m: F.transform(_near_terms(m), lambda t: F.concat(m["entity"], F.lit("\n"), t)))))
    return marked.select(*keep, F.explode(pairs).alias("pair")).select(
        *keep, F.substring_index("pair", "\n", 1).alias("entity"), F.substring_index("pair", "\n", -1).alias("term"))


def _text_terms(marked: DataFrame, texts: DataFrame) -> DataFrame:
    """(text_key, terms): the revealing terms near the personal data of each text, with their shares."""
    revealing = stored(revealing_terms(texts, marked), "revealing-terms")
    # Copies of a text share their terms, so each text is looked up once.
    asked = _near(marked, ["text_key"]).distinct()
    return stored(asked.join(revealing, ["entity", "term"]).groupBy("text_key", "term").agg(F.max("share").alias("share"))
                  .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("term", "share"))).alias("terms")), "text-terms")


def _marked(docs: DataFrame, key: Column, text: str) -> tuple[DataFrame, DataFrame]:
    """Per document its personal data and, if there is any, the text and its hash; and the texts of all documents."""
    given = docs.select(key.alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    found = given.select("key", "text", F.explode(F.array(personal_data(F.col("text")))).alias("mentions"))
    some = F.size("mentions") > 0
    return stored(found.select("key", "mentions", F.when(some, F.col("text")).alias("text"), F.when(some, F.sha2("text", 256)).alias("text_key")),
                  "personal-data"), given.select("text")


def _action(share: Column) -> Column:
    return F.when(share >= REMOVE_FROM, "remove").when(share >= GENERALISE_FROM, "generalise")


def private_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each document holds personal data or terms that give it away.

    Returns per row of ``docs``: ``key`` and ``spans``, an array of ``start``
    and ``end`` in code points (the end not included), ``kind`` (email, ip,
    card, phone or term) and ``action`` (remove or generalise), ordered by start
    and then by kind as listed. Spans of personal data may overlap; those of
    terms lie outside them. NULL and empty texts have none. Repeated rows count
    as documents of their own and get equal spans, whatever their keys; other
    columns are ignored.
    """
    marked, texts = _marked(docs, F.col(f"`{key}`"), text)
    holders = marked.where("text_key IS NOT NULL")
    known = holders.join(_text_terms(holders, texts), "text_key", "left")
    names = F.array(*[F.lit(kind[0]) for kind in KINDS], F.lit("term"))

    def span(found: Column, number: Column, action: Column) -> Column:
        return F.struct(found["start"].alias("start"), number.alias("number"), found["end"].alias("end"), action.alias("action"))

    def term_spans(words: Column) -> Column:
        revealing = F.filter(words, lambda w: F.map_contains_key("terms", F.lower(w["value"])) & ~F.exists(
            "mentions", lambda m: (m["start"] < w["end"]) & (w["start"] < m["end"])))
        return F.transform(revealing, lambda w: span(w, F.lit(len(KINDS)), _action(F.try_element_at("terms", F.lower(w["value"])))))

    base = F.transform("mentions", lambda m: span(m, m["kind"], F.lit("remove")))
    every = F.when(F.col("terms").isNull(), base).otherwise(F.concat(base, term_spans(located(F.col("text"), TERM))))
    spans = F.transform(F.array_sort(every), lambda s: F.struct(s["start"], s["end"], F.get(names, s["number"]).alias("kind"), s["action"]))
    found = known.select("key", spans.alias("spans"))
    none = marked.where("text_key IS NULL").select("key", F.array().cast(found.schema["spans"].dataType).alias("spans"))
    return found.unionByName(none).withColumnRenamed("key", key)


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind, such as [EMAIL], and revealing terms generalised or removed.

    A generalised term becomes [NAME] if it has a capital first letter, else
    [TERM]. Where personal data of two kinds overlaps, the kind listed first is
    replaced. All rows and columns stay; a NULL text stays NULL.
    """
    marked, texts = _marked(docs, F.lit(None).cast("long"), text)
    terms = _text_terms(marked.where("text_key IS NOT NULL"), texts)
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.sha2(F.col(f"`{text}`"), 256).alias("text_key"))
    known = given.join(terms, "text_key", "left")
    row = F.col("row")
    return known.select(*[(_cleaned(row[c], F.col("terms"), 0) if c == text else row[c]).alias(c) for c in docs.columns])


def _cleaned(text: Column, terms: Column, number: int) -> Column:
    """The text without personal data of the kinds from ``number`` on, nor revealing terms between it."""
    if number == len(KINDS):
        general = lambda word: F.when(word.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[TERM]")
        action = lambda word: _action(F.try_element_at(terms, F.lower(word)))
        return F.when(terms.isNull(), text).otherwise(_replaced(text, TERM, lambda gap: gap, lambda word: F.when(action(word) == "remove", "").when(
            action(word) == "generalise", general(word)).otherwise(word)))
    name, _, pattern, valid, _ = KINDS[number]
    return _replaced(text, pattern, lambda gap: _cleaned(gap, terms, number + 1), lambda value: F.when(valid(value), f"[{name.upper()}]").otherwise(value))


def _replaced(text: Column, pattern: str, between: Callable[[Column], Column], new: Callable[[Column], Column]) -> Column:
    """The text with ``new`` in place of every match of the pattern, and ``between`` in place of what lies between them."""
    return scoped(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.array_join(F.zip_with(
        F.split(text, pattern, -1), found, lambda gap, value: F.concat(
            between(gap), F.when(value.isNull(), "").otherwise(new(value)))), ""))
