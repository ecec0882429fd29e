"""Invariants over the given tables: totals reconcile, order holds, partitioning and plans are sound."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ratelens.jobs import ingest, ratings, reviews
from ratelens.plans import ratings as R
from ratelens.plans import reviews as V


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = f"{data_root}/odd"
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("ratings", "movies", "users", "occupations", "reviews", "stopwords")}


def test_counts_reconcile_with_rows(odd):
    r, m, u = odd["ratings"], odd["movies"], odd["users"]
    counted = r.where("rating is not null")
    yearly = R.yearly_ratings(r).agg(F.sum("n_ratings")).first()[0]
    assert yearly == counted.where("ts is not null").count()
    listed = counted.join(m.select("movie_id"), "movie_id", "left_semi").count()
    assert R.movie_ratings(r, m).agg(F.sum("n_ratings")).first()[0] == listed
    per_gender = R.movie_gender_stats(r, u).agg(F.sum("n_ratings")).first()[0]
    assert per_gender == counted.join(u.select("user_id"), "user_id", "left_semi").count()
    per_category = V.reviews_per_category(odd["reviews"]).agg(F.sum("cnt")).first()[0]
    assert per_category == odd["reviews"].where("id is not null").count()


def test_repartitioning_changes_nothing(odd):
    r, m = odd["ratings"], odd["movies"]

    def rows(df):
        return sorted((g, round(a, 9), n) for g, a, n in df.collect())

    assert rows(R.genre_ratings(r, m)) == rows(R.genre_ratings(r.repartition(13, "user_id"), m.repartition(3)))


def test_ordered_results(odd):
    words = [(r["word"], r["cnt"]) for r in V.frequent_words(V.review_tokens(odd["reviews"], odd["stopwords"]), 10).collect()]
    assert words == sorted(words, key=lambda t: (-t[1], t[0]))
    cats = [(r["category"], r["cnt"]) for r in V.reviews_per_category(odd["reviews"]).collect()]
    assert cats == sorted(cats, key=lambda t: (-t[1], "" if t[0] is None else "\x01" + t[0]))


@pytest.mark.parametrize("module", [ingest, ratings, reviews], ids=lambda m: m.__name__.rsplit(".", 1)[-1])
def test_no_python_evaluation_in_plans(spark, data_root, module):
    from ratelens.__main__ import available_jobs

    for name, job in available_jobs().items():
        if job.__module__ != module.__name__:
            continue
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            job(spark, f"{data_root}/sf0.001").explain()
        assert "Python" not in out.getvalue(), name
