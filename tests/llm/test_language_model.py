"""Language model scores against counts in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import language_model


def tokens(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["<end>"]


def scores(spark, rows):
    docs = spark.createDataFrame([(i, t, learn, 0.5) for i, t, learn in rows], "doc_id long, text string, learn boolean, score double").repartition(3)
    out = language_model.language_model_scores(docs, F.col("learn")).select("doc.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    return sorted(map(tuple, out.collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    follow = {i: rng.sample(range(60), 3) for i in range(60)}
    out = []
    for i in range(400):
        w = rng.randrange(60)
        words = []
        for _ in range(rng.randrange(30)):
            words.append(f"W{w}" if rng.random() < 0.97 else f"new{rng.randrange(10**6)}")
            w = rng.choice(follow[w])
        out.append((i, " ".join(words), i % 7 != 2))
    return [*out, (400, None, True), (401, "", False), (402, "É\u00a0é \n W1", None), (5, "w1 w1", True), (5, "w1 w1", True)]


@pytest.mark.parametrize("range_bytes", [16 << 20, 500])
def test_counts_and_base_scores_are_exact(spark, rows, monkeypatch, range_bytes):
    monkeypatch.setattr(language_model, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    count = Counter(t for _, text, learn in rows if learn for t in tokens(text))
    total, size = sum(count.values()), len(count)
    expected = []
    for i, text, _ in rows:
        own = tokens(text)
        base = sum(math.log10((count[t] + 1) / (total + size + 1)) for t in own)
        expected.append((i, len(own), sum(count[t] > 0 for t in own), total, base))
    out = scores(spark, rows)
    for mine, theirs in zip(out, sorted(expected, key=str)):
        assert mine[:4] == theirs[:4] and mine[4] == pytest.approx(theirs[4])
    # Word order is predictable here, so the mixture must beat single words on held-out texts.
    held = {i for i, _, learn in rows if not learn and i < 400}
    assert sum(r[5] for r in out if r[0] in held) > 0.75 * sum(r[4] for r in out if r[0] in held)


def test_probabilities_add_up_to_one():
    """After any context, all known tokens and one unknown share a probability of 1."""
    weights = np.full((language_model.BUCKETS, 3), 1 / 3)
    pair, word = np.array([3, 1, 0, 0]), np.array([4, 3, 2, 0])
    p, bucket = language_model.estimates(pair, np.full(4, 4), word, 9, 3)
    assert (weights[bucket].T * p).sum() == pytest.approx(1.0)


def test_mixture_follows_the_better_estimate():
    cells = np.array([[1, 80, 8, 900], [1, language_model._NONE, 8, 100], [5, 8, 80, 1000]])
    weights = language_model.learn_mixture(cells)
    assert weights[1].argmax() == 0 and weights[5].argmax() == 1
    assert weights.sum(axis=1) == pytest.approx(1.0) and (weights > 0).all()


def test_without_training_texts(spark):
    out = scores(spark, [(1, "a b", False), (2, None, False)])
    assert [r[:4] for r in out] == [(1, 3, 0, 0), (2, 1, 0, 0)] and all(r[5] <= 0 for r in out)
    assert scores(spark, []) == []
