"""Quality rules of documents as a ledger of measurements and failure bits.

Every rule is evaluated once.  The ledger keeps what was measured and one bit
for each rule that a document fails.  A policy is a mask of the rules that
count; applying another version of it, or asking what each rule adds to it,
needs only the stored bits and never the texts.  All work is in native
column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words in a window that may repeat

# Rules in the order of their bits; each is true for a document that fails it.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 30 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
    "word_length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
    "capitals": lambda: F.col("n_capitals") > F.col("n_small"),
}

# Versions of the policy: the rules that count.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_words"),
    2: tuple(RULES),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in windows found twice or more in the array of words."""
    last = F.size(words) - (WINDOW - 1)
    windows = F.when(
        last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    )

    def positions(hashes: Column) -> Column:
        """Ascending positions of windows whose hash occurs again."""
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.array_sort(F.array_compact(_let(placed, lambda p: F.transform(p, lambda x, j: F.when(
            (F.get(p, j - 1)["h"] == x["h"]) | (F.get(p, j + 1)["h"] == x["h"]), x["i"]
        )))))

    def covered(at: Column) -> Column:
        """Words covered by the windows at these positions, each counted once."""
        steps = F.transform(at, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.coalesce(
        _let(windows, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), _let(positions(h), covered)
        )),
        F.lit(0),
    )


def _count_other(text: Column, pattern: str) -> Column:
    """Characters of the text outside all matches of the pattern."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of every document of ``docs`` (doc_id, text); null texts have no words.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``),
    n_lines (lines with a word), n_dup_lines (of these, equal to an earlier
    one), n_repeat_words (in windows of eight words that occur twice or more),
    n_capitals and n_small (letters).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_word = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")
    ))
    by_line = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
    ))
    return docs.select(
        "doc_id",
        by_word.alias("by_word"),
        by_line.alias("by_line"),
        _count_other(text, BLANKS).alias("word_chars"),
        _count_other(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        _count_other(text, r"\P{Lu}+").alias("n_capitals"),
        _count_other(text, r"\P{Ll}+").alias("n_small"),
    ).select("doc_id", "by_word.*", "by_line.*", "word_chars", "n_symbols", "n_capitals", "n_small")


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements of every document, and ``failures``: bit i is set if it fails the i-th rule."""
    bits = [F.when(fails(), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs).withColumn("failures", total)


def policy_mask(version: int) -> int:
    """Bits of the rules that count in this version of the policy."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[version])


def passes(version: int) -> Column:
    """Whether a row of the ledger passes this version of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule adds to a policy, one row per rule that counts.

    Returns rule, n_failed (documents that fail it) and n_only (documents that
    would pass without it).
    """
    by_mask = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(version))).alias("mask")).count()
    rules = F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).alias("bit"))
        for i, rule in enumerate(RULES) if rule in POLICIES[version]
    ))
    return by_mask.select("mask", "count", F.explode(rules).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
    )
