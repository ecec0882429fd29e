"""Histories of movies and deliveries on hand-made and made-up rows, against plain loops."""

from __future__ import annotations

import random
import re
from datetime import date

from pyspark.sql import functions as F

from ratelens.plans import activity as A
from ratelens.plans import movie_history as H
from ratelens.plans import ratings as R

DAY = 86400
RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up(seed: int, n: int) -> list[tuple]:
    """Made-up ratings: one movie holds most of them, times repeat, lie before 1970 or at day borders, and some come in bursts."""
    rng = random.Random(seed)
    times = [-DAY, -1, 1, DAY - 1, DAY, DAY + 1, 40 * DAY, -(2**62), *[rng.randrange(-20 * DAY, 60 * DAY) for _ in range(n // 3)]]
    times += [50 * DAY + rng.randrange(3000) for _ in range(n // 20)]
    out = [(rng.randrange(40), rng.choice((7, 7, 7, 8, 9)), rng.choice((0.5, 3.7, 4.0)), rng.choice(times)) for _ in range(n)]
    return out + [(1, 7, None, 5), (1, 7, 2.0, None), (1, 7, 2.0, 0)]


def counted(ratings):
    return [r for r in ratings if r[2] is not None and r[3]]


def test_prior_mean_equals_a_plain_loop(spark):
    ratings = made_up(1, 600)
    expected = []
    for user, movie, rating, ts in counted(ratings):
        before = [r[2] for r in counted(ratings) if r[1] == movie and r[3] < ts]
        expected.append((user, movie, rating, ts, round(sum(before) / len(before), 9) if before else None, len(before)))
    found = H.ratings_with_prior_mean(spark.createDataFrame(ratings, RATINGS)).withColumn("prior_avg", F.round("prior_avg", 9))
    assert rows(found) == sorted(expected, key=repr)


def test_busy_periods_equal_a_plain_loop(spark):
    ratings = [r for r in made_up(2, 500) if r[3] != -(2**62)]
    known = counted(ratings)
    span = max(r[3] for r in known) - min(r[3] for r in known)
    expected = []
    for movie in {r[1] for r in known}:
        times = sorted(r[3] for r in known if r[1] == movie)
        periods: list[list[int]] = []
        for start in sorted(set(times)):
            held = sum(start <= t < start + DAY for t in times)
            if held >= 5 and held * span >= 3 * len(times) * DAY:
                if periods and start <= periods[-1][1]:
                    periods[-1][1] = start + DAY
                else:
                    periods.append([start, start + DAY])
        expected += [(*r, *p) for r in known if r[1] == movie for p in periods if p[0] <= r[3] < p[1]]
    found = rows(H.ratings_in_busy_periods(spark.createDataFrame(ratings, RATINGS)))
    assert found == sorted(expected, key=repr) and 0 < len(found) < len(known)


def test_periods_that_touch_are_one(spark):
    """Ratings of a quiet year, and two bursts exactly a day apart; a third comes a second too late to touch."""
    quiet = [(1, 2, 3.0, 1 + i * 40 * DAY) for i in range(10)]
    start = 100 * DAY + 500
    bursts = [(i, 7, 3.0, start + DAY * (i // 5) + (i // 10)) for i in range(15)]
    found = H.busy_periods(spark.createDataFrame(quiet + bursts, RATINGS))
    assert rows(found) == [(7, start, start + 2 * DAY), (7, start + 2 * DAY + 1, start + 3 * DAY + 1)]


def test_stretches_are_counted_by_running_sums(spark):
    """A frame that begins at each rating would be summed up anew for each, which takes the square of a busy day's ratings."""
    found = H.busy_periods(spark.createDataFrame([(i, 7, 3.0, 400 * DAY * (i // 9) + i + 1) for i in range(10)], RATINGS))
    frames = re.findall(r"specifiedwindowframe\((\w+), ([^,]+),", found._jdf.queryExecution().optimizedPlan().toString())
    assert ("RangeFrame", "unboundedpreceding$()") in frames and not [f for f in frames if f[1].startswith("currentrow")]
    assert rows(found) == [(7, 1, 5 + DAY)]


def test_trend_looks_back_thirty_days(spark):
    ratings = [(1, 7, 1.0, 5), (1, 7, 2.0, 5), (2, 7, 3.0, 29 * DAY), (3, 7, 5.0, 30 * DAY), (3, 8, 5.0, 90 * DAY), (3, 8, 5.0, 2**62)]
    day = lambda n: date.fromordinal(date(1970, 1, 1).toordinal() + n)
    assert rows(H.movie_rating_trend(spark.createDataFrame(ratings, RATINGS))) == [
        (7, day(0), 1.5, 2), (7, day(29), 2.0, 3), (7, day(30), 4.0, 2), (8, day(90), 5.0, 1)
    ]


def test_cube_tells_missing_values_from_subtotals(spark):
    ratings = spark.createDataFrame([(1, 7, 1.0, 1), (1, 7, 2.0, 1), (2, 7, 6.0, 1), (3, 7, None, 1), (99, 7, 9.0, 1)], RATINGS)
    users = spark.createDataFrame([(1, "M", 20, 4), (2, None, None, None), (3, "F", 5, 4)], "user_id bigint, gender string, age int, occupation_id bigint")
    occupations = spark.createDataFrame([(5, "Baker")], "occupation_id bigint, occupation string")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in R.rating_cube(ratings, users, occupations).collect()}
    assert len(found) == 15 and found[(False, False, False, None, None, None)] == (3.0, 3)
    assert found[(True, False, False, None, None, None)] == (6.0, 1) and found[(True, False, False, "M", None, None)] == (1.5, 2)
    assert found[(False, True, True, None, "18-35", "Occupation_4")] == (1.5, 2) and found[(False, False, True, None, None, "Occupation_None")] == (6.0, 1)
    assert R.rating_cube(ratings.limit(0), users, occupations).count() == 0


def test_deliveries_are_compared_with_repeats(spark):
    held = {1: "aab", 2: "abbc", 4: "a", 5: ""}
    values = {"a": (1, 7, 1.0, None), "b": (1, 7, None, 5), "c": (2, 7, 1.0, 5)}
    arrivals = [(i, d, *values[v]) for d, vs in held.items() for i, v in enumerate(vs)]
    table = spark.createDataFrame(arrivals, "arrival_id bigint, delivery_no bigint, " + RATINGS)
    assert rows(A.delivery_changes(table)) == sorted([(2, *values["a"], 1, 1, 0), (2, *values["b"], 1, 0, 1), (2, *values["c"], 0, 0, 1)], key=repr)


def test_merged_sketches_are_close_to_exact_counts(spark, data_root):
    ratings = spark.read.parquet(f"{data_root}/sf0.01/ratings.parquet")
    sketches = A.daily_rater_sketches(ratings)
    exact = ratings.where("rating is not null and ts <> 0").groupBy(F.trunc(F.to_date(F.timestamp_seconds("ts")), "month").alias("month"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    exact = {r[0]: r[1] for r in exact.agg(F.countDistinct("user_id")).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    found = {r[0]: r[1] for r in A.monthly_rater_estimates(sketches).collect()}
    assert set(found) == set(exact) and len(found) > 60
    assert all(abs(found[m] - n) <= 0.02 * n for m, n in exact.items())
    [whole] = A.estimated_raters(sketches, F.lit("all").alias("period")).collect()
    assert abs(whole.est_raters / ratings.where("rating is not null and ts <> 0").select("user_id").distinct().count() - 1) < 0.03
