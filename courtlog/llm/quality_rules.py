"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Every line is judged on its own by punctuation, navigation and boilerplate
rules. Failing lines are removed and the rest is the cleaned text. A document
is rejected when the removed lines held more than ``max_lost`` of its words,
or when it fails the base checks (too short, or mostly repeated passages).
Everything is one projection of built-in functions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.llm.columns import scoped, with_fields, word_count, words_of

# Marks that prose uses rarely: markup, tables, shouting.
MARKS = r"#*$%&|<>=~^_\\{}!"
# Three or more short items between separators: a menu or a breadcrumb trail.
NAVIGATION = r"(?:[|•»›·][^|•»›·\n]{0,60}){3}"
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|copyright|licensed under|cookie (?:policy|settings)|privacy policy"
    r"|terms of (?:use|service)|subscribe (?:now|to our)|click here|sign in|log in|enable javascript)\b"
)
# One word five times or more in a row.
STUTTER = r"(?:^|[ \t])([^ \t-\r]+)(?:[ \t]+\1){4}(?=[ \t]|$)"
SENTENCE_MARK = r"[.!?:;…。！？؟।]"

WINDOW = 8
FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "words_lost", "clean_text", "base_failed", "kept"]


def line_fails(line: Column, max_marks: float = 0.05, boilerplate_chars: int = 240, unpunctuated_chars: int = 400) -> Column:
    """True for a line that breaks a punctuation, navigation or boilerplate rule.

    * punctuation: more than ``max_marks`` of the characters are markup or
      shouting marks, or ``unpunctuated_chars`` or more characters without a
      single sentence mark;
    * navigation: a run of short items between separators;
    * boilerplate: a notice or a page control in a line of at most
      ``boilerplate_chars`` characters (longer lines are prose that mentions
      it), or filler that repeats one word again and again.
    """
    marks = F.length(F.regexp_replace(line, f"[^{MARKS}]+", ""))
    return (
        (marks > max_marks * F.length(line))
        | ((F.length(line) >= unpunctuated_chars) & ~line.rlike(SENTENCE_MARK))
        | line.rlike(NAVIGATION)
        | line.rlike(STUTTER)
        | ((F.length(line) <= boilerplate_chars) & line.rlike(BOILERPLATE))
    )


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a ``window``-word passage found twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts with a repeated window
    pay for the sort that finds which words the repeated windows cover.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(window))))

    def repeated_starts(by_hash: Column) -> Column:
        def same(e: Column, i: Column) -> Column:
            return F.get(by_hash, i).getField("hash").eqNullSafe(e.getField("hash"))
        return F.filter(by_hash, lambda e, i: same(e, i - 1) | same(e, i + 1))

    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(positions, i + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(found: Column) -> Column:
        by_hash = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        positions = F.sort_array(F.transform(scoped(by_hash, repeated_starts), lambda e: e.getField("at")))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), scoped(positions, covered)).otherwise(F.lit(0))

    return F.when(F.size(words) > window, scoped(hashes, count)).otherwise(F.lit(0)).cast("long")


def _measures(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(joined, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            repeated_window_words(words).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        with_words = F.filter(lines, lambda line: line.rlike(r"[^ \t-\r]"))
        judged = F.transform(lines, lambda line: F.struct(line.alias("line"), line_fails(line).alias("fails")))
        return F.struct(
            scoped(with_words, lambda some: F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines"),
            scoped(judged, lambda all_lines: F.struct(
                F.aggregate(F.filter(all_lines, lambda e: e.getField("fails")), F.lit(0).cast("long"),
                            lambda total, e: total + word_count(e.getField("line"))).alias("words_lost"),
                F.array_join(F.transform(F.filter(all_lines, lambda e: ~e.getField("fails")), lambda e: e.getField("line")), "\n").alias("clean_text"),
            )).alias("cleaned"),
        )

    whole = F.coalesce(text, F.lit(""))
    return F.struct(scoped(words_of(text), of_words).alias("words"), scoped(F.split(whole, "\n", -1), of_lines).alias("lines"))


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    max_lost: float = 0.5,
    min_words: int = 20,
    max_repeated: float = 0.3,
) -> DataFrame:
    """Measure, clean and judge every document; no row is dropped.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``,
    ``words_lost`` (words in removed lines), ``clean_text``, ``base_failed``
    and ``kept``. A NULL or empty text has no words, an empty ``clean_text``
    and is not kept. Repeated rows are judged alike. An input column with the
    name of an added one is replaced.
    """
    return with_fields(docs, scoped(_measures(F.col(f"`{text}`")), lambda m: F.struct(
        *[m["words"][n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_repeat_words")],
        m["lines"]["n_dup_lines"].alias("n_dup_lines"),
        m["lines"]["cleaned"]["words_lost"].alias("words_lost"),
        m["lines"]["cleaned"]["clean_text"].alias("clean_text"),
        ((m["words"]["n_words"] < min_words)
         | (m["words"]["n_repeat_words"] > max_repeated * m["words"]["n_words"])).alias("base_failed"),
        ((m["words"]["n_words"] >= min_words)
         & (m["words"]["n_repeat_words"] <= max_repeated * m["words"]["n_words"])
         & (m["lines"]["cleaned"]["words_lost"] <= max_lost * m["words"]["n_words"])).alias("kept"),
    )), FIELDS)


def keep_clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The kept documents with their cleaned texts, in the columns of ``docs``.

    ``n_chars``, where there is such a column, is counted again.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    new = {text: F.col("clean_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return apply_quality_rules(rows).where("kept").select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
