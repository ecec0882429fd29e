"""The language network: gradients against differences, and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import language_id

SYLLABLES = {"aa": ["th", "ing", "er", "on"], "bb": ["é", "eau", "qu", "on"], "cc": ["sch", "ung", "er", "ß"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 256, (6, 5))
    filled = np.arange(6)[:, None] < np.array([6, 6, 3, 1, 6])
    labels = np.array([0, 1, 0, 1, 1])
    arrays = [rng.normal(0, 0.5, s) for s in ((24, 256), (24, 8), (2, 8)) * 2] + [np.zeros(2)]
    model = language_id.LanguageModel(["a", "b"], [tuple(arrays[:3]), tuple(arrays[3:6])], arrays[6])
    _, found = language_id.gradients(model, x, filled, labels)
    for a, g in zip(arrays, found):
        flat = [np.unravel_index(i, a.shape) for i in np.argsort(-np.abs(g).ravel())[:4]]
        for at in flat:
            before = a[at]
            a[at] = before + 1e-2
            up = language_id.gradients(model, x, filled, labels)[0]
            a[at] = before - 1e-2
            down = language_id.gradients(model, x, filled, labels)[0]
            a[at] = before
            assert g[at] == pytest.approx((up - down) / 2e-2, rel=0.02, abs=1e-4)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(0)
    rows = [(i, text(rng, lang, rng.randrange(4, 60)), lang) for i in range(240) for lang in [sorted(SYLLABLES)[i % 3]]]
    docs = spark.createDataFrame([*rows, (None, None, "aa"), (1, "", None)], "doc_id long, text string, lang string")
    model = language_id.learned_languages(docs)
    long = text(rng, "bb", 60_000)
    odd = [(900, None, "und"), (901, "", "und"), (902, "12 .", "und"), (903, long, "bb"), (904, long[:100] + text(rng, "cc", 400), "cc")]
    fresh = [(i, text(rng, lang, 30), lang) for i, lang in enumerate(sorted(SYLLABLES) * 20)] + odd
    new = spark.createDataFrame([(i, t, w, 3.0) for i, t, w in fresh], "doc_id long, text string, lang string, score double")
    out = language_id.document_languages(new, model).select("doc.*", F.struct("lang_pred", "score").alias("found")).collect()
    assert len(out) == len(fresh) and all(0 <= r.found.score <= 1 and r.score == 3.0 for r in out)
    assert sum(r.found.lang_pred == r.lang for r in out) >= 0.97 * len(out)
    assert all(r.found.lang_pred == r.lang for r in out if r.doc_id >= 900)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    rows = language_id.document_languages(docs, language_id.learned_languages(docs)).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)]
