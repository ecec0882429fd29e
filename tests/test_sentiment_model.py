"""The sentiment classifier beats the majority label on held-out reviews, and scores every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratelens.plans import sentiment_model as M


def test_holdout_accuracy_beats_majority(spark, data_root):
    tables = f"{data_root}/sf0.1"
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    stopwords = spark.read.parquet(f"{tables}/stopwords.parquet")
    scored = M.review_sentiment_model(reviews, stopwords)
    assert scored.count() == reviews.count()
    acc = M.holdout_accuracy(scored).first()
    held = scored.where(F.col("holdout") & F.col("sentiment").isin(*M.LABELS))
    majority = held.groupBy("sentiment").count().agg(F.max("count")).first()[0] / acc["n_rows"]
    assert acc["n_rows"] > 100
    assert acc["accuracy"] > majority + 0.05, (acc["accuracy"], majority)


def test_split_is_stable(spark):
    # Made-up reviews for the test.
    rows = [(i, f"room {i}", "GENERAL", "HOTEL", "positive") for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, comment string, category string, aspect string, sentiment string")
    stopwords = spark.createDataFrame([("the",)], "sw string")
    first = {r["id"] for r in M.review_features(df, stopwords).where("holdout").collect()}
    second = {r["id"] for r in M.review_features(df.repartition(7), stopwords).where("holdout").collect()}
    assert first == second and 10 < len(first) < 80


def test_job_scores_every_review_row(spark, data_root):
    from ratelens.jobs import reviews

    tables = f"{data_root}/sf0.001"
    scored = reviews.review_sentiment_model(spark, tables)
    assert scored.count() == spark.read.parquet(f"{tables}/reviews.parquet").count()
    assert {r[0] for r in scored.select("predicted_sentiment").distinct().collect()} <= set(M.LABELS)


def test_features_are_made_without_a_shuffle(spark):
    df = spark.createDataFrame([(1, "phòng sạch", "GENERAL", "HOTEL", "positive")], "id long, comment string, category string, aspect string, sentiment string")
    features = M.review_features(df, spark.createDataFrame([("phòng",)], "sw string"))
    assert "Exchange" not in features._jdf.queryExecution().executedPlan().toString()
    assert [r["tokens"] for r in features.collect()] == [["sạch"]]
