"""Quality rules: a threshold table compiled into one projection.

Every measure is a built-in expression over the whole text, so a document is
judged where it is read, without a shuffle or a Python worker.  A rule names a
measure and the least and greatest value that a good text may have; a null text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table, words

# Frequent short words of English, French, German and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "de", "la", "le", "et", "les", "des",
              "en", "un", "une", "der", "die", "und", "das", "den", "ist", "el", "que", "y", "los", "se")
STOP_LANGUAGES = ("en", "fr", "de", "es")
SYMBOLS = "[#*$%&|<>]"

# measure, least, greatest; None leaves a side open.
Rule = tuple[str, float | None, float | None]
BASE_RULES: tuple[Rule, ...] = (
    ("n_words", 50, None),
    ("repeat_ratio", None, 0.5),
)
RULES: tuple[Rule, ...] = (
    ("word_length", 2.5, 12.0),     # mean code points of a word
    ("symbol_ratio", None, 0.1),    # symbols of markup and tables per word
    ("shout_ratio", None, 0.1),     # exclamation marks per word
    ("stop_ratio", 0.02, None),     # share of words that are stop words
    ("dup_line_ratio", None, 0.3),  # share of lines that repeat an earlier one, if more than one does
)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules may name, and no other column.

    Counts: n_words; word_chars, code points in words; n_symbols; n_dup_lines,
    lines with a word that equal an earlier line; n_repeat_words, words inside a
    three-word window that occurs twice or more.  With a column ``lang``, texts of
    languages without stop words here have no stop_ratio, so no rule on it rejects them.
    """
    known = F.coalesce(F.col("lang").isin(*STOP_LANGUAGES), F.lit(True)) if "lang" in docs.columns else F.lit(True)
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns({"_text": body, "_words": words(F.col(text))})
    out = out.withColumns({"n_words": F.size("_words").cast("long"), "_windows": F.expr(
        "CASE WHEN size(_words) > 2 THEN transform(sequence(0, size(_words) - 3),"
        " i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) ELSE array() END")})
    # Equal windows stand side by side once sorted by hash.
    out = out.withColumn("_sorted", F.expr("sort_array(transform(_windows, (h, i) -> struct(h AS hash, i AS place)))"))
    out = out.withColumn("_again", F.expr(
        "sort_array(transform(filter(_sorted, (x, i) -> coalesce(x.hash = get(_sorted, i - 1).hash, false)"
        " OR coalesce(x.hash = get(_sorted, i + 1).hash, false)), x -> x.place))"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    out = out.withColumns({
        "_lines": lines,
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "_shouts": F.regexp_count("_text", F.lit("!")),
        "_stops": F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))),
        "n_repeat_words": F.expr(
            "aggregate(transform(_again, (p, i) -> least(3L, coalesce(get(_again, i + 1) - p, 3L))), 0L, (a, b) -> a + b)")})
    out = out.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    share = lambda count, whole: F.when(F.col(whole) > 0, F.col(count) / F.col(whole)).otherwise(0.0)
    return out.withColumn("_n_lines", F.size("_lines")).withColumns({
        "repeat_ratio": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words"),
        "symbol_ratio": share("n_symbols", "n_words"), "shout_ratio": share("_shouts", "n_words"),
        "stop_ratio": F.when(known, share("_stops", "n_words")),
        "dup_line_ratio": F.when(F.col("n_dup_lines") > 1, F.col("n_dup_lines") / F.col("_n_lines")).otherwise(0.0),
    }).drop("_text", "_words", "_windows", "_sorted", "_again", "_lines", "_n_lines", "_shouts", "_stops")


def broken(rules: Sequence[Rule]) -> Column:
    """The names of the measures that lie outside their rule, in table order.

    The row id in it is always true.  It keeps a filter on the result above this
    column; pushed below, the filter would repeat every measure it is made of.
    """
    def name_if_outside(rule: Rule):
        name, least, greatest = rule
        outside = F.lit(False)
        if least is not None:
            outside = outside | (F.col(name) < least)
        if greatest is not None:
            outside = outside | (F.col(name) > greatest)
        return F.when(outside, F.lit(name))
    return F.when(F.monotonically_increasing_id() >= 0, F.array_compact(F.array(*map(name_if_outside, rules))))


def judge_quality(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its measures, base_failed, broken_rules and kept."""
    judged = measure(docs.select("doc_id", "text", *[c for c in docs.columns if c == "lang"])).drop("text", "lang")
    return judged.withColumns({"base_failed": F.size(broken(base)) > 0, "broken_rules": broken([*base, *rules])}) \
        .withColumn("kept", F.size("broken_rules") == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, ratios and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, folder, "documents"))


def keep_good(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule, with all their columns."""
    judged = measure(docs.select(F.struct("*").alias("_row"), "text", *[c for c in docs.columns if c == "lang"]))
    return judged.select("_row", broken([*base, *rules]).alias("_broken")).where(F.size("_broken") == 0).select("_row.*")
