"""The toxicity model on small labelled texts, made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ratelens.llm import toxicity

WORDS = [f"w{i}" for i in range(200)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    out = []
    for i in range(600):
        toxic = i % 3 == 0
        words = rng.choices(WORDS, k=rng.randrange(5, 60))
        if toxic and i % 2:
            words.insert(rng.randrange(len(words)), rng.choice(["badword", "nastily", "nastiest"]))
        if rng.random() < (0.6 if toxic else 0.02):
            words.append("muslims")
        out.append((" ".join(words), int(toxic)))
    return out


def scores(spark, model, texts):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double").coalesce(1)
    return [r.score for r in sorted(toxicity.toxicity_scores(docs, model).collect(), key=lambda r: r.doc.doc_id)]


def test_swapped_groups_score_alike(spark, rows, monkeypatch):
    labelled = spark.createDataFrame([*rows, (None, 0), ("", 0), ("w1", None)], "text string, toxic int")
    texts = ["w1 badword w2", "w3 Nastier w4", "w5 w6", "w7 muslims w8", "w7 christians w8", None, ""]
    fair = scores(spark, toxicity.train(labelled), texts)
    monkeypatch.setattr(toxicity, "SWAP_PENALTY", 0.0)
    unfair = scores(spark, toxicity.train(labelled), texts)
    assert min(fair[:2]) > 0.6 and max(fair[2], fair[5], fair[6]) < toxicity.TOXIC_FROM and fair[5] == fair[6]
    assert abs(fair[3] - fair[4]) < 0.05 < abs(unfair[3] - unfair[4])
    assert fair[3] < toxicity.TOXIC_FROM < unfair[3]


def test_no_labels(spark):
    model = toxicity.train(spark.createDataFrame([], "text string, toxic int"))
    assert scores(spark, model, ["a", None]) == [0.5, 0.5]


def test_features_count_once_a_text():
    features = np.unique(toxicity._features(pa.array(["abcdefg"]))[0].ravel())
    texts, found = toxicity.occurring(pa.array(["abcdefg ABCDEFG", None, "abcdxyz"]), features)
    assert texts.tolist() == [0] * 4 + [2]
