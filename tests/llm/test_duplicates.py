"""Near, exact and passage deduplication against plain calculations on all pairs."""

import hashlib
import re

import numpy as np
import pytest

from panelworks.llm import chunks, exact_dedup, graph, near_dedup, passage_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text, k):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected_groups(rows, k, percent):
    sets = {i: shingles(text, k) for i, text in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


@pytest.mark.parametrize(("k", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, odd_texts, k, percent):
    found = near_dedup.near_duplicates(documents(odd_texts), k, percent).collect()
    assert {tuple(r) for r in found} == expected_groups(odd_texts, k, percent)
    assert len(found) == len(odd_texts)


def test_near_duplicates_of_a_large_group_of_near_copies(documents):
    rng = np.random.default_rng(5)
    base = [f"a{i}" for i in range(200)]
    rows = []
    for i in range(120):
        words = list(base)
        for at in rng.choice(200, rng.integers(0, 12), replace=False):
            words[at] = f"b{i}_{at}"
        rows.append((i, " ".join(words)))
    found = near_dedup.near_duplicates(documents(rows), 3, 85).collect()
    assert {tuple(r) for r in found} == expected_groups(rows, 3, 85)


def test_near_duplicates_among_unlinked_documents_of_one_template(documents):
    template = [f"t{i}" for i in range(300)]
    rows = []
    for i in range(600):  # unrelated documents are 0.77 similar, the two of a pair 0.82
        own = [f"p{i // 2}_{j}" for j in range(14)] + [f"d{i}_{j}" for j in range(31)]
        rows.append((i, " ".join(template + own)))
    found = near_dedup.near_duplicates(documents(rows), 1, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(600)}


def test_shingles_of_every_text_are_counted(documents):
    rows = [(i, f"the same end {i} x{i} y{i}") for i in range(3000)] + [(3000, None), (3001, " ")]
    counts = near_dedup.shingle_counts(documents(rows), 3)
    assert counts.sum() == sum(len(shingles(text, 3)) for _, text in rows)
    # Only "the same end" is in all texts; the bins of other shingles stay far smaller.
    assert np.sort(counts)[-1] >= 3000 and np.sort(counts)[-2] < 20


def test_signatures_agree_as_often_as_sets():
    rng = np.random.default_rng(1)
    signer = near_dedup.Signer(64)
    for size in (4, 40, 4000):
        agree = []
        for _ in range(40):
            one = rng.integers(0, 2**64, size, np.uint64)
            other = np.concatenate([one[size // 4 :], rng.integers(0, 2**64, size // 4, np.uint64)])
            agree.append((signer.signature(np.sort(one)) == signer.signature(np.sort(other))).mean())
        assert abs(np.mean(agree) - 0.6) < 0.08  # three quarters of each are in both


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, 40), (50, 40)]
    df = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {40: 40, 50: 40}


def test_exact_duplicates_equal_plain_grouping(documents, odd_texts):
    groups = {}
    for i, text in odd_texts:
        normal = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(normal, []).append((-len(text or ""), i))
    expected = {
        (i, min(group)[1], len(group), i == min(group)[1], hashlib.sha256(normal.encode()).hexdigest())
        for normal, group in groups.items() for _, i in group
    }
    found = exact_dedup.exact_duplicates(documents(odd_texts)).collect()
    assert {(*r[:4], r.digest.hex()) for r in found} == expected


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**20, 5000, np.uint64) * np.uint64(2**27)
    parts = [exact_dedup.merge_counts(x, np.ones(len(x))) for x in (prints[:2000], prints[2000:])]
    read = [exact_dedup.unpack_filter(0, exact_dedup.pack_filter(*part)) for part in parts]
    keys, counts = exact_dedup.merge_counts(*(np.concatenate(x) for x in zip(*read, strict=True)))
    expected, n = np.unique(prints, return_counts=True)
    assert (keys == expected).all() and (counts == n).all()


@pytest.mark.parametrize(("chunk_bytes", "common"), [(12_000_000, 10_000), (2_000, 1)])
def test_passages_equal_plain_search(documents, odd_texts, monkeypatch, chunk_bytes, common):
    monkeypatch.setattr(chunks.chunk_texts, "__defaults__", (chunk_bytes,))
    monkeypatch.setattr(passage_dedup, "COMMON", common)
    found = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(documents(odd_texts)).collect()}
    seen, removed = set(), 0
    for i, text in sorted(odd_texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[j : j + 50]) for j in range(len(words) - 49)]
        gone = {k for j, w in enumerate(windows) if w in seen for k in range(j, j + 50)}
        seen.update(windows)
        removed += len(gone)
        row = found.pop(i)
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert WORD.findall(row.text or "") == [w for k, w in enumerate(words) if k not in gone]
        assert gone or row.text == text
    assert removed and not found


def test_empty_tables(documents):
    for operator in (near_dedup.near_duplicates, exact_dedup.exact_duplicates, passage_dedup.remove_repeated_passages):
        assert operator(documents([])).collect() == []


def test_repeated_rows_keep_their_number(documents):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "x y z")]
    for operator in (near_dedup.near_duplicates, exact_dedup.exact_duplicates, passage_dedup.remove_repeated_passages):
        assert sorted(r.doc_id for r in operator(documents(rows)).collect()) == [1, 1, 2]


@pytest.mark.parametrize("runs", [1, 4095, 4096, 50_000])
def test_filters_grow_with_their_runs(runs):
    quotients = np.random.default_rng(runs).choice(2**16, runs, replace=False).astype(np.uint64)
    prints = np.unique(np.concatenate([quotients << np.uint64(32) | np.uint64(r) for r in (0, 7, 2**32 - 1)]))
    packed = exact_dedup.pack_filter(prints, np.arange(len(prints)))
    found, counts = exact_dedup.unpack_filter(0, packed)
    assert np.array_equal(found, prints) and np.array_equal(counts, np.arange(len(prints)))
    assert len(packed["occupied"]) == min(2 * runs, 8192)
