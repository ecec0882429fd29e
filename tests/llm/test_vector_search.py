"""Threshold search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import vector_search


def brute_force(rows, k, every=5):
    ok = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    out = []
    for q, v in dict((i, v) for i, v in ok if i % every == 0).items():
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in ok if i != q and len(w) == len(v))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def found(spark, rows, k):
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<bigint>").withColumn("score", F.lit("mine"))
    return sorted(tuple(r) for r in vector_search.top_k_search(vectors, F.col("vec_id") % 5 == 0, k).collect())


@pytest.mark.parametrize("shape", ["random", "ties", "one hot vector"])
def test_matches_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr(vector_search, "STEP", 3)
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 50)
    rng = np.random.default_rng(1)
    values = rng.integers(-3, 4, (150, 4)) if shape == "ties" else rng.integers(-900, 900, (150, 4))
    if shape == "one hot vector":
        values[30:120] = values[30]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    assert found(spark, rows, 7) == brute_force(rows, 7)


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (5, [0, 0]), (1, [3, 4]), (1, [3, 4]), (2, None), (3, [1, None]), (None, [9, 9]), (4, [7]), (10, [7]), (15, [1, 2, 3]), (6, []), (20, [])]
    assert found(spark, rows, 3) == brute_force(rows, 3)
    assert found(spark, [], 3) == []


def test_computed_vectors_are_computed_once(spark):
    rows = [(0, [0.5, 1.0]), (5, None), (1, [2.0, 3.0]), (2, [None, 1.0]), (3, []), (None, [1.0, 1.0]), (10, [float("nan"), 1.0]), (15, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = table.select("vec_id", vector_search.whole_number_components(F.col("embedding"), 2.0).alias("vector"))
    found = vector_search.top_k_search(vectors, F.col("vec_id") % 5 == 0, 2)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 16), (0, 2, 15, 6), (15, 1, 1, 20), (15, 2, 0, 6)]
    # Once for all vectors and once for the queries.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("transform(") == 2


def test_stops_before_the_end_of_the_lists():
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                Counted.read += len(key)
            return np.asarray(super().__getitem__(key))

    vectors = np.zeros((5000, 2), np.int64)
    vectors[:, 0] = np.arange(5000)
    order = np.argsort(vectors, axis=0, kind="stable")
    ids, scores = vector_search.threshold_search(np.arange(5000), vectors.view(Counted), order, -1, np.array([2, 0]), 3)
    assert ids.tolist() == [4999, 4998, 4997] and scores.tolist() == [9998, 9996, 9994]
    assert Counted.read < 500


def test_stops_when_every_vector_is_met(monkeypatch):
    # The first step of both lists meets all vectors, but the threshold stays above their score of 0.
    vectors = np.stack([np.arange(256), -np.arange(256)], axis=1)
    order = np.argsort(vectors, axis=0, kind="stable")
    steps = []
    lexsort = np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: steps.append(keys) or lexsort(keys))
    ids, scores = vector_search.threshold_search(np.arange(256), vectors, order, 1, np.array([1, 1]), 3)
    assert ids.tolist() == [0, 2, 3] and scores.tolist() == [0, 0, 0]
    assert len(steps) == 1


def test_components_become_whole_numbers(spark):
    rows = [([0.5, -0.0001],), ([float("nan"), 1.0],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    df = spark.createDataFrame(rows, "e array<float>").select(vector_search.whole_number_components(F.col("e")).alias("v"))
    assert [r.v for r in df.collect()] == [[512, -1], None, None, None, None, []]
