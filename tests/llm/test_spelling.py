"""Spelling variants against a comparison of all words."""

import collections
import itertools
import random
import re

import pytest

from panelworks.llm import spelling


def is_near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain(texts, letters=5, least=3, times=2):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    counts = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: sorted((-counts[v], v) for v in counts if is_near(w, v)) for w in counts}
    form = {w: x[0][1] if x and -x[0][0] >= times * counts[w] else None for w, x in near.items()}
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def make(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(3)


@pytest.mark.parametrize("frequent", [None, frozenset(), frozenset(a + b for a in "^abcé" for b in "abcé$")])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, frequent):
    if frequent is not None:
        monkeypatch.setattr(spelling, "frequent_pairs", lambda words: frequent)
    rng = random.Random(4)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randrange(4, 9))) for _ in range(700)}
    words = sorted(words) + ["Über", "ÜBERALL", "überall", "straße", "strasse", "aaaaa", "aaaaaa", "aaaaaaa", "x" * 3000, "x" * 3001]
    texts = [" ".join([w.title() if len(w) % 3 else w] * rng.choice((1, 3, 4, 7, 15, 40))) for w in words]
    texts += [None, "", "12 34", "a-b", texts[0], texts[0]]
    found = spelling.spelling_variants(make(spark, texts)).collect()
    assert {tuple(r) for r in found} == plain(texts) and len({r.word for r in found}) == len(found)


def test_chains_lead_to_one_root(spark):
    words = ["abcde", "abcdef", "abcdefg", "abcdefgh", "abcdefghi", "abcdefghij"]
    texts = [" ".join([w] * 3 * 2**i) for i, w in enumerate(words)]
    found = {r.word: r.root for r in spelling.spelling_variants(make(spark, texts)).collect()}
    assert found == dict.fromkeys(words, "abcdefghij")


def test_near_words_share_a_list():
    rng = random.Random(7)
    pairs = frozenset("".join(p) for p in itertools.product("^abc", "abc$") if rng.random() < 0.5)
    for _ in range(20000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(5, 14)))
        at, new = rng.randrange(len(word) + 1), rng.choice(["", "a", "b", "c", "d"])
        other = word[:at] + new + word[at + rng.randrange(2) :]
        if len(other) >= 5 and is_near(word, other):
            one, two = spelling.gram_lists(word, pairs), spelling.gram_lists(other, pairs)
            shared = {key for key, lacks in one if not lacks} & {key for key, _ in two}
            assert shared or {key for key, _ in one} & {key for key, lacks in two if not lacks}


def test_tables_without_words(spark):
    for texts in ([], [None], ["a b c"]):
        assert spelling.spelling_variants(make(spark, texts)).collect() == []
