r"""Quality rules for whole texts, run as a short-circuit cascade.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage
return. The base measures are taken for every document; the rules of the cascade then run one after
another, and a document that one of them rejects skips the rest. Their order comes from a sample:
each rule's cost per row is timed and its rejections are counted, and the rule with most rejections
per second goes first. The order changes the work and ``rejected_by``, never which documents are kept.

Everything is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Rows on which the rules are timed; they only set the rules' order.
SAMPLE_ROWS = 2_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """Use a value several times, also inside lambdas, while it is computed once per row."""
    return F.transform(F.array(value), then)[0]


#: The rules of the cascade, as SQL conditions: each rejects a document if it holds. They may use the
#: base measures and ``text``.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2.5 * n_words OR word_chars > 14 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "few_letters": r"length(regexp_replace(text, r'[^\p{L}]+', '')) < 0.6 * word_chars",
    "few_distinct_words": r"size(array_distinct(split(lower(text), r'[\x20\x09-\x0D]+'))) < 0.2 * n_words",
    "no_sentence": "NOT text RLIKE '[.!?。！？؟।]'",
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three that occur at least twice in the text."""
    runs = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        starts = _once(placed, lambda p: F.sort_array(F.transform(F.filter(
            F.transform(p, lambda x, i: F.struct(x["at"].alias("at"), (
                ((i > 0) & (F.get(p, i - 1)["run"] == x["run"]))
                | F.coalesce(F.get(p, i + 1)["run"] == x["run"], F.lit(False))).alias("again"))),
            lambda x: x["again"]), lambda x: x["at"])))
        # Each repeated run adds the words up to the next one's start, at most three.
        covered = _once(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(covered)

    return _once(runs, count)


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the base measures of each document. A null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = F.struct(
        _once(_words(text), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"))).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _once(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
              ).alias("lines"))
    return documents.select("doc_id", text.alias("text"), measures.alias("m")).select(
        "doc_id", "text", "m.words.*", "m.n_symbols", "m.lines.*").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def rule_order(documents: DataFrame, rules: dict[str, str] | None = None, rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by rejections per second on a sample of about ``rows`` documents, best first."""
    rules = RULES if rules is None else rules
    total = documents.count()
    sample = measured(documents.sample(min(1.0, rows / max(total, 1)), seed=7)).where(~F.col("base_failed")).cache()
    try:
        def timed(condition: Column) -> tuple[float, int]:
            begun = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            return time.perf_counter() - begun, rejected

        timed(F.col("text") == "")  # fills the cache
        idle, _ = timed(F.lit(False))
        gain = {}
        for name, condition in rules.items():
            cost, rejected = timed(F.expr(condition))
            gain[name] = rejected / max(cost - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def judge_quality(documents: DataFrame, rules: dict[str, str] | None = None,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: base measures, ``base_failed``, ``rejected_by`` and ``kept``.

    Null and empty texts fail the base rule. Rows that repeat are judged alike; further columns of
    the input are ignored.
    """
    rules = RULES if rules is None else rules
    first = F.when(F.col("base_failed"), F.lit("base"))
    for name in rule_order(documents, rules, sample_rows):
        first = first.when(F.expr(rules[name]), F.lit(name))
    judged = measured(documents).withColumn("rejected_by", first)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", F.col("rejected_by").isNull().alias("kept"), "rejected_by")
