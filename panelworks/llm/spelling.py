"""Spelling variants: words grouped with the frequent word that they nearly equal.

Words are cut into grams of variable length: two characters, or three where
the first two are frequent.  The frequent pairs are the dictionary, of bounded
size.  One changed character affects only grams around it; for every word and
place of change the bounds of the affected grams are known.  The grams beyond
these bounds are the same in both words, with all that lies before or after
them.  So two words at one change from each other both stand in the list of
the last gram before and the first gram after it.  Lists are merged by a join,
and only words of one list, which differ in a few characters at most, are
compared.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.rows import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST_GRAM = 3
MOST_PAIRS = 1000  # a pair of characters is frequent if it has more than one in so many places
BASE, MASK = 0x9E3779B97F4A7C15, 2**64 - 1


def grams(text: str, frequent: frozenset[str]) -> tuple[list[int], list[int]]:
    """Starts and ends of the grams of a text, without those that lie in an earlier one."""
    starts, ends, covered = [], [], 0
    for start in range(len(text) - 1):
        end = min(len(text), start + (LONGEST_GRAM if text[start : start + 2] in frequent else 2))
        if end > covered:
            starts.append(start)
            ends.append(end)
            covered = end
    return starts, ends


def gram_lists(word: str, frequent: frozenset[str]) -> set[tuple[int, bool]]:
    """Lists in which a word stands, each by a hash, and whether it stands there as a word that lacks a character.

    A gram before the changed characters is the same in both words if nothing
    from them on was looked at to find it.  One after them is the same if no
    gram that reaches them can cover it.
    """
    text = f"^{word}$"
    starts, ends = grams(text, frequent)
    size = len(text)
    before, after = [0], [0]
    for c in text:
        before.append((before[-1] * BASE + ord(c)) & MASK)
    for c in reversed(text):
        after.append((after[-1] * BASE + ord(c)) & MASK)
    found = set()
    for at in range(1, size):
        last = bisect_right(starts, at - LONGEST_GRAM) - 1
        left = ends[last] if last >= 0 else 0
        for lacks in (False, True):
            end = at if lacks else at + 1
            if end == size:
                continue  # the closing mark doesn't change
            first = max(bisect_left(starts, end), bisect_left(ends, end + LONGEST_GRAM))
            right = size - starts[first] if first < len(starts) else 0
            key = (before[left] * 3 + after[right] * 5 + (size + lacks) * BASE) & MASK
            found.add((((key ^ key >> 32) * BASE & MASK) - 2**63, lacks))
    return found


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """Words of ``least_letters`` or more that occur ``least_count`` times or more in all texts: word, n."""
    run = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return (
        docs.select(F.explode(run).alias("word"))
        .where(F.char_length("word") >= least_letters)
        .groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count)
    )


def frequent_pairs(words: DataFrame) -> frozenset[str]:
    """Pairs of characters that make up more than a thousandth of all in the words; fewer than a thousand."""
    places = F.explode(F.sequence(F.lit(1), F.char_length("word") - 1))
    pairs = words.select("word", places.alias("at")).groupBy(F.substring("word", F.col("at"), F.lit(2)).alias("pair")).count()
    pairs = stored(pairs)
    total = pairs.agg(F.sum("count")).first()[0] or 0
    return frozenset(r.pair for r in pairs.where(F.col("count") * MOST_PAIRS > total).collect())


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by one character: word, near, near_n; both orders."""
    frequent = frequent_pairs(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                rows = [
                    (key, lacks, i) for i, word in enumerate(batch.column("word").to_pylist())
                    for key, lacks in gram_lists(word, frequent)
                ]
                if rows:
                    keys, lacks, place = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64()), pa.array(lacks), *(c.take(pa.array(place)) for c in batch.columns)],
                        ["list", "lacks", "word", "n"],
                    )

    lists = words.select("word", "n").mapInArrow(run, "list long, lacks boolean, word string, n long")
    one, other = lists.where("not lacks").alias("one"), lists.alias("other")
    apart = "(other.lacks or one.word < other.word) and levenshtein(one.word, other.word, 1) = 1"
    found = one.join(other, (F.col("one.list") == F.col("other.list")) & F.expr(apart))
    both = F.explode(F.array(
        F.struct(F.col("one.word").alias("word"), F.col("other.word").alias("near"), F.col("other.n").alias("near_n")),
        F.struct(F.col("other.word").alias("word"), F.col("one.word").alias("near"), F.col("one.n").alias("near_n")),
    ))
    return found.select(both.alias("pair")).select("pair.*").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) from every word to the last: word, root.

    Each round doubles the length of the steps.  Forms grow in frequency, so
    there are no circles and only a few rounds.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        steps = after.select("word", "root")
        if after.where("next is not null").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Group the words of ``docs`` (text) with the frequent words that they vary.

    Words are runs of Latin letters, A-Z taken as a-z; null texts have none,
    and other columns are ignored.  Two words are near if they differ by one
    inserted, deleted or replaced character.  The form of a word is its most
    frequent near word, of equals the first in code-point order, if it is
    ``times`` as frequent or more.  Following forms leads to the root.

    Returns word, form (or null), root (the word itself if it has no form), n,
    n_near and form_n for every word of ``least_letters`` or more with
    ``least_count`` occurrences or more.  Repeated rows count as often as they
    occur; an empty table gives an empty result; a text or word may have any
    length.  With ``least_letters`` below 4 short words share one list.
    """
    words = stored(count_words(docs, least_letters, least_count))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    )
    is_form = -F.col("best.minus") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus")).alias("form_n"),
    ))
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
