"""Near-duplicate components against all pairs by brute force."""

import random

import numpy as np
import pytest

from ratelens.llm import components, jaccard_join


def shingles(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    label = {i: i for i, _ in rows}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for x, a in enumerate(sets):
        for y, b in enumerate(sets[:x]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(rows[x][0]), root(rows[y][0])))
                label[high] = low
    return sorted((i, len(s), root(i)) for (i, _), s in zip(rows, sets))


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, node int").repartition(3)
    return sorted(tuple(r) for r in jaccard_join.near_duplicates(docs).collect())


def edited(rng, words, share):
    return [rng.choice(VOCABULARY) if rng.random() < share else w for w in words]


VOCABULARY = [f"w{i}" for i in range(3000)]


@pytest.mark.parametrize("block_shingles", [1_000_000, 4_000])
def test_edited_copies_match_brute_force(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(3)
    passage = rng.choices(VOCABULARY, k=60)
    texts = []
    for length in (1, 3, 5, 6, 9, 20, 60, 130, 400, 900):
        base = rng.choices(VOCABULARY, k=length)
        texts += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.05, 0.1)]
        texts.append(" ".join(base + rng.choices(VOCABULARY, k=length // 4)))
    texts += [" ".join(passage + rng.choices(VOCABULARY, k=rng.randrange(5, 90))) for _ in range(60)]
    hot = rng.choices(VOCABULARY, k=150)
    texts += [" ".join(edited(rng, hot, rng.random() * 0.05)) for _ in range(80)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert found(spark, rows) == brute_force(rows)


def test_pairs_within_shared_templates(spark, monkeypatch):
    """Two templates make up most of every text, so that the texts of a pair fall into different blocks."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 1_000)
    monkeypatch.setattr(jaccard_join, "ANCHORS", 2)
    rng = random.Random(8)
    site, sections = rng.choices(VOCABULARY, k=66), [rng.choices(VOCABULARY, k=38) for _ in range(2)]
    texts = []
    for i in range(80):
        own = rng.choices(VOCABULARY, k=20)
        texts += [" ".join(site + sections[i % 2] + own), " ".join(site + sections[i % 2] + own[:5] + rng.choices(VOCABULARY, k=1) + own[6:12] + rng.choices(VOCABULARY, k=1) + own[13:])]
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    assert len({c for _, _, c in expected}) == 80
    assert found(spark, rows) == expected


def test_odd_rows(spark):
    rows = [(5, None), (4, ""), (3, " \n"), (9, "One two"), (2, "one  TWO\n"), (7, "É"), (6, "é"), (9, "One two"), (8, "a b c d e"), (1, "a b c d e f")]
    assert found(spark, rows) == sorted([(5, 0, 5), (4, 0, 4), (3, 0, 3), (9, 1, 2), (2, 1, 2), (7, 1, 7), (6, 1, 6), (9, 1, 2), (8, 1, 8), (1, 2, 1)])
    assert found(spark, []) == []
    docs = spark.createDataFrame([(None, "one two"), (1, "one two")], "doc_id long, text string")
    assert {tuple(r) for r in jaccard_join.near_duplicates(docs).collect()} == {(1, 1, 1), (None, 1, None)}


def test_rows_of_one_id_belong_together(spark):
    rows = [(3, "x y"), (3, "p q"), (1, "p q"), (4, "x y")]
    assert {r[2] for r in found(spark, rows)} == {1}


def test_signatures_meet_across_bands():
    rng = np.random.default_rng(5)
    for size in (4, 9, 16, 20, 33, 64, 130, 257, 700):
        for _ in range(20):
            larger = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
            smaller = np.sort(rng.choice(larger, -(-3 * len(larger) // 4), replace=False))
            mine, theirs = (set(jaccard_join.signatures(s, np.array([0, len(s)]))[1].tolist()) for s in (larger, smaller))
            assert mine & theirs


def test_small_sets_that_link_always_share_a_signature():
    """The two larger sets' own shingle falls into the part of all shared ones, so no part has the same content in both."""
    shared = np.array([1, 2, 3], dtype=np.uint64) << np.uint64(20)
    larger = np.concatenate([shared, np.array([4 << 20], dtype=np.uint64)])
    mine, theirs = (set(jaccard_join.signatures(s, np.array([0, len(s)]))[1].tolist()) for s in (larger, shared))
    assert mine & theirs


def test_texts_of_one_component_are_not_paired_again(spark, monkeypatch):
    rng = random.Random(4)
    copied = rng.choices(VOCABULARY, k=150)
    texts = [" ".join(edited(rng, copied, rng.random() * 0.01)) for _ in range(120)] + [" ".join(copied[:40] + rng.choices(VOCABULARY, k=90))]
    stored, pairs = jaccard_join.stored, []

    def counting(df, name):
        table = stored(df, name)
        if name == "pairs":
            pairs.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "stored", counting)
    rows = list(enumerate(texts))
    assert found(spark, rows) == brute_force(rows)
    assert pairs and pairs[0] <= len(texts)


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "x y z"), (2, "p q r"), (3, "p q r"), (None, "p q r"), (None, None), (None, "")]
    kept = jaccard_join.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "p q r"), (1, "a b c"), (1, "x y z"), (2, "p q r")]


def test_components_of_long_chains_and_stars(spark):
    rows = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 150)]
    out = components.connected_components(spark.createDataFrame(rows, "a long, b long"))
    assert {r.node: r.component for r in out.collect()} == {**{i: 0 for i in range(61)}, **{i: 100 for i in [*range(100, 160), 200]}}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_sketches_bound_the_difference_of_sets():
    rng = np.random.default_rng(6)
    for size in (1, 40, 500, 700, 1100, 5000):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        for share in (0.0, 0.1, 0.3, 1.0):
            b = np.unique(np.where(rng.random(len(a)) < share, rng.integers(0, 2**63, len(a), dtype=np.uint64), a))[: max(1, size * 9 // 10)]
            ends = [jaccard_join.sketches(s, np.array([0, len(s)])) for s in (a, b)]
            width = min(len(e[0].as_py()) for e in ends)
            x, y = (jaccard_join._as_rows(e, width) for e in ends)
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_texts_with_only_a_passage_in_common_are_not_sent(spark, monkeypatch):
    rng = random.Random(9)
    passage = rng.choices(VOCABULARY, k=80)
    texts = [" ".join(passage + rng.choices(VOCABULARY, k=120)) for _ in range(60)]
    stored, rows = jaccard_join.stored, {}

    def counting(df, name):
        table = stored(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(jaccard_join, "stored", counting)
    assert {c for _, _, c in found(spark, list(enumerate(texts)))} == set(range(60))
    assert rows["signature-members"] > 0 and rows["hub-blocks"] == 0
