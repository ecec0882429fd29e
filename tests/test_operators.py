"""Operators: hot-key split join, bounded broadcast and rows at the maximum."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from ratelens.operators.joins import bounded_broadcast, hot_keys, split_hot_join
from ratelens.operators.ranking import rows_at_max


def test_split_hot_join_equals_plain_join(spark):
    # A third of the fact rows share key 1; key 0 has no dimension row; some keys are null.
    fact = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"),
    )
    dim = spark.range(1, 50).select(F.col("id").alias("k"), (F.col("id") * 10).alias("d"))
    assert 1 in hot_keys(fact, "k", 0.05)
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=repr)
        got = sorted(map(tuple, split_hot_join(fact, dim, "k", how, min_share=0.05).collect()), key=repr)
        assert got == expected, how


def test_bounded_broadcast_checks_the_size(spark):
    small, large = spark.range(10), spark.range(1000)

    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            spark.range(100).join(df, "id").explain()
        return out.getvalue()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(bounded_broadcast(small, max_rows=100))
        assert "BroadcastHashJoin" not in plan(bounded_broadcast(large, max_rows=100))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "k string, cnt bigint")
    assert sorted(r["k"] for r in rows_at_max(df, "cnt").collect()) == ["a", "b"]
    assert rows_at_max(df.where("cnt > 5"), "cnt").count() == 0


def test_conditional_means_equal_long_stats_pivoted(spark):
    from ratelens.operators.aggregates import mean, pivot_segments, segment_totals

    rows = [(1, "M", 4.0), (1, "F", 2.0), (1, "M", 3.0), (2, "U", 5.0), (3, "F", 1.0), (3, None, 2.0)]
    df = spark.createDataFrame(rows, "movie_id bigint, gender string, rating double")
    wide = segment_totals(df, ["movie_id"], "gender", ["M", "F"]).select(
        "movie_id", mean("sum_0", "n_0").alias("M"), mean("sum_1", "n_1").alias("F")
    )
    long = df.groupBy("movie_id", "gender").agg(F.avg("rating").alias("avg_rating"))
    pivoted = pivot_segments(long, ["movie_id"], "gender", ["M", "F"])
    assert sorted(map(tuple, wide.collect())) == sorted(map(tuple, pivoted.select("movie_id", "M", "F").collect()))


def test_scale_settings_grow_with_input():
    from ratelens.session import scale_settings

    small = scale_settings(10 * 1024**2, 8)
    large = scale_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert large["spark.sql.adaptive.enabled"] == "true"


def test_split_hot_join_on_real_hot_users(spark, data_root):
    tables = f"{data_root}/odd"
    ratings = spark.read.parquet(f"{tables}/ratings.parquet").select("user_id", "movie_id", "rating")
    users = spark.read.parquet(f"{tables}/users.parquet").select("user_id", "gender")
    assert {1, 2} <= set(hot_keys(ratings, "user_id", 0.005))
    for how in ("inner", "left"):
        plain = sorted(map(tuple, ratings.join(users, "user_id", how).collect()), key=repr)
        split = sorted(map(tuple, split_hot_join(ratings, users, "user_id", how, min_share=0.005).collect()), key=repr)
        assert split == plain, how


def test_sampled_hot_keys_keep_the_join_exact(spark, data_root, monkeypatch):
    from ratelens.operators import joins

    tables = f"{data_root}/odd"
    ratings = spark.read.parquet(f"{tables}/ratings.parquet").select("user_id", "movie_id", "rating")
    users = spark.read.parquet(f"{tables}/users.parquet").select("user_id", "gender")
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE_ROWS", 20_000)
    assert {1, 2} <= set(hot_keys(ratings, "user_id", 0.005))
    plain = sorted(map(tuple, ratings.join(users, "user_id").collect()), key=repr)
    split = sorted(map(tuple, split_hot_join(ratings, users, "user_id", min_share=0.005).collect()), key=repr)
    assert split == plain


def test_chained_joins_look_for_hot_keys_in_the_first_table(spark, monkeypatch):
    from ratelens.operators import joins

    fact = spark.range(3000).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50).alias("b"))
    a, b = spark.range(7).select(F.col("id").alias("a"), (F.col("id") * 2).alias("x")), spark.range(50).select(F.col("id").alias("b"), (F.col("id") * 3).alias("y"))
    searched = []
    table = joins.hot_key_table
    monkeypatch.setattr(joins, "hot_key_table", lambda df, *rest: searched.append(df) or table(df, *rest))
    options = {"max_broadcast_rows": 0, "min_share": 0.05, "keys_from": fact}
    joined = joins.dimension_join(joins.dimension_join(fact, a, "a", **options), b, "b", **options)
    assert searched == [fact, fact]
    assert sorted(map(tuple, joined.select("a", "b", "x", "y").collect())) == sorted((r.a, r.b, r.a * 2, r.b * 3) for r in fact.collect())


def test_dimension_that_spark_broadcasts_reads_the_fact_once(spark, monkeypatch):
    from ratelens.operators import joins

    # Half of the rows share key 1; key 60 is not listed and some keys are null. The dimension has more rows than may be marked for broadcast.
    fact = spark.range(3000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.col("id") % 61).alias("k"), F.col("id").alias("v")
    )
    dim = spark.range(60).select(F.col("id").alias("k"), (F.col("id") * 10).alias("d"))
    searched = []
    table = joins.hot_key_table
    monkeypatch.setattr(joins, "hot_key_table", lambda df, *rest: searched.append(df) or table(df, *rest))
    for how in ("inner", "left"):
        plain = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=repr)
        joined = joins.dimension_join(fact, dim, "k", how, max_broadcast_rows=5)
        assert not searched and "Union" not in joined._jdf.queryExecution().toString()
        assert sorted(map(tuple, joined.collect()), key=repr) == plain, how
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100b")
        try:
            split = joins.dimension_join(fact, dim, "k", how, max_broadcast_rows=5)
            assert searched.pop() is fact
            assert sorted(map(tuple, split.collect()), key=repr) == plain, how
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
