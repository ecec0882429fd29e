"""The pipeline's stages on a few documents made up for the test."""

import random

import pytest

import corpus_pipeline


def test_every_stage_does_its_part(spark, scratch):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("th", "er", "on", "in", "at") for b in ("ing", "ed", "ly", "tion", "es", "an")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, copied = text(40), text(200)
    docs = [(i, text(60) + (" badword" if i % 5 == 0 else ""), "en", f"s{i % 3}", 1) for i in range(300)]
    docs += [(1000, copied, "en", "s0", 1), (1001, copied + " the", "en", None, None), (1002, passage, None, "s1", 1), (1003, "12 34", "en", "s1", 1), (1004, None, "en", "s1", 1), (None, text(70), None, None, None)]
    benchmark = [(1, passage)]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("benchmark", benchmark, "item_id long, text string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    out = spark.read.parquet(f"{scratch}/documents.parquet")
    gone = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before, columns = {r.doc_id for r in out.collect()}, out.columns
        stage(spark, out, scratch).write.parquet(f"{scratch}/stage-{i}")
        out = spark.read.parquet(f"{scratch}/stage-{i}")
        assert out.columns == columns
        gone.append(before - {r.doc_id for r in out.collect()})
    assert gone[:4] == [{1003, 1004}, {i for i in range(300) if i % 5 == 0}, {1001}, {1002}]
    assert out.count() > 0


def test_no_documents(spark, scratch):
    for name, schema in (
        ("documents", "doc_id long, text string, lang string, source string, n_chars long"),
        ("benchmark", "item_id long, text string"),
        ("labels", "doc_id long, quality int, toxic int"),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


@pytest.mark.parametrize("labels", [[], [(99, 1, 1)], [(i, 1, i % 2) for i in range(4)]])
def test_filters_with_nothing_to_learn_from_keep_clean_documents(spark, scratch, labels):
    rows = [(i, f"plain text number {i}", None, "s0", 1) for i in range(8)] + [(8, "12 34", None, "s0", 1), (9, None, None, "s0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    told = corpus_pipeline.identify_languages(spark, docs, scratch)
    assert told.columns == docs.columns
    assert sorted(r.doc_id for r in told.collect()) == list(range(8))
    assert sorted(r.doc_id for r in corpus_pipeline.remove_toxic(spark, told, scratch).collect()) == list(range(8))


def test_missing_languages_are_filled_and_unwanted_ones_go(spark, scratch):
    """Made-up texts in two alphabets."""
    rng = random.Random(2)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, text("abcde" if i % 2 else "αβγδε"), ("x" if i % 2 else "y") if i < 150 else None, "s0", 1) for i in range(180)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    told = corpus_pipeline.identify_languages(spark, docs, scratch).collect()
    assert {r.doc_id: r.lang for r in told} == {i: "x" if i % 2 else "y" for i in range(180)}
    assert {r.doc_id % 2 for r in corpus_pipeline.identify_languages(spark, docs, scratch, wanted=["x"]).collect()} == {1}
