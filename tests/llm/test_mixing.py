"""Mixing sources: targets by hand, exact totals, odd rows."""

import pytest
from pyspark.sql import functions as F

from ratelens.llm import mixing


def mix(spark, rows, weights, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long, copies string")
    weights = spark.createDataFrame(weights, "source string, weight double")
    return mixing.plan_mix(docs, mixing.word_count(F.col("text")), weights, **options).select("doc.*", F.struct("size", "source_size", "target", "copies").alias("out")).collect()


def doc(i, source, words):
    return (i, source, None if words is None else " ".join(["w"] * words), -1, "kept")


def test_targets_stop_at_twice_the_source_and_the_rest_is_reshared(spark):
    rows = [doc(i, "a", 10) for i in range(10)] + [doc(i, "b", 10) for i in range(40)] + [doc(i, None, 10) for i in range(50)]
    out = mix(spark, rows, [("a", 3.0), ("b", 1.0), (None, 2.0)])
    targets = {r.source: r.out.target for r in out}
    assert targets == {"a": 200.0, "b": pytest.approx(1300 / 3), None: pytest.approx(2600 / 3)}
    for source, target in targets.items():
        taken = sum(r.out.size * r.out["copies"] for r in out if r.source == source)
        assert abs(taken - target) <= 10
    assert all(0 <= r.out["copies"] <= 2 and r["copies"] == "kept" and r["size"] == -1 for r in out)


def test_skewed_sizes_come_near_their_target_and_reruns_agree(spark):
    rows = [doc(i, "ab"[i % 2], 1 + (i * i) % 97 + 300 * (i % 31 == 0)) for i in range(400)]
    one, two = (mix(spark, rows, [("a", 1.0), ("b", 5.0)]) for _ in range(2))
    assert sorted(map(str, one)) == sorted(map(str, two))
    for source in "ab":
        own = [r.out for r in one if r.source == source]
        assert sum(r.size * r["copies"] for r in own) == pytest.approx(own[0].target, rel=0.03)


def test_null_empty_and_repeated_rows(spark):
    rows = [doc(None, None, None), doc(1, "a", 0), doc(2, "a", 5), doc(2, "a", 5), doc(None, "a", 7)]
    out = mix(spark, rows, [("a", 1.0), (None, 1.0)])
    assert len(out) == 5
    assert {r.source: r.out.source_size for r in out} == {None: 0, "a": 17}
    assert mix(spark, [], []) == []


def test_mixed_documents_repeat_whole_rows(spark):
    docs = spark.createDataFrame([doc(1, "a", 4), doc(2, "a", 4), doc(3, "b", 1000)], "doc_id long, source string, text string, size long, copies string")
    weights = mixing.cyclic_weights(docs, (1000.0, 1.0))
    assert {(r.source, r.weight) for r in weights.collect()} == {("a", 1000.0), ("b", 1.0)}
    mixed = mixing.mixed_documents(docs, weights)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect() if r.source == "a") == [1, 1, 2, 2]
