"""Phrases against a plain count of all runs of words."""

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelworks.llm import phrases


def plain(rows, longest, least, cover, most):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if 2 <= len(p) and a >= least}
        hidden = {
            p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= cover * f[p[i:j]]
        }
        ranked = []
        for p in set(often) - hidden:
            score, cut = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.add((lang, rank, text.decode(), -a, left, right, total[lang], -score))
    return found


def make(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n int, phrase int").repartition(3)


@pytest.mark.parametrize(("longest", "least", "cover", "most", "stretch"), [
    (5, 3, 100, 2000, 8_000_000), (5, 3, 100, 2000, 300), (4, 2, 60, 5, 2000), (2, 2, 100, 2000, 8_000_000),
])
def test_collocations_equal_plain_counts(spark, monkeypatch, longest, least, cover, most, stretch):
    monkeypatch.setattr(phrases, "STRETCH_BYTES", stretch)
    rng = np.random.default_rng(3)
    words = ["A", "b", "Ça", "d.", "E,f", "g\n", "中", "\U0001f600", "h\t", "i j k l m", "I J K", "n o", "<x>"]
    weights = np.arange(len(words), 0, -1) / (len(words) * (len(words) + 1) / 2)
    rows = [(" ".join(rng.choice(words, rng.integers(0, 60), p=weights)), ["en", "de", None, "und"][i % 4]) for i in range(80)]
    rows += [(None, "en"), ("", "en"), (" \n", "fr"), ("a b " * 3000, "es"), rows[0], rows[0]]
    found = phrases.collocations(make(spark, rows), longest, least, cover, most).collect()
    assert {tuple(r) for r in found} == plain(rows, longest, least, cover, most) and len(found) == len({(r.lang, r.rank) for r in found})


def test_tables_without_phrases(spark):
    for rows in ([], [(None, None)], [("one two three", "en")]):
        assert phrases.collocations(make(spark, rows)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.range(1).select(F.expr(
        "cast(1000 * cast(9000000000000000 as decimal(19)) * cast(9000000000000001 as decimal(19)) as decimal(38))"
        " div (cast(9000000000000000 as decimal(19)) * cast(7 as decimal(19)))"
    ).alias("x")).first()
    assert row.x == 1000 * 9000000000000001 // 7


def test_full_filters_change_no_result(spark, monkeypatch):
    rows = [(f"a b{i % 7} c{i % 3} d", "en") for i in range(60)]
    monkeypatch.setattr(phrases, "MOST_SLOTS", 1)
    monkeypatch.setattr(phrases, "GROUP_BITS", 6)
    monkeypatch.setattr(phrases, "PART_BITS", 2)
    assert {tuple(r) for r in phrases.collocations(make(spark, rows), 4, 5).collect()} == plain(rows, 4, 5, 100, 2000)
