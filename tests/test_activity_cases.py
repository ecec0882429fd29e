"""Values of the analyses of deliveries, returning raters, phrases and landed ratings on small hand-made tables."""

from __future__ import annotations

import os
from datetime import date

from ratelens.jobs import ingest, streams
from ratelens.plans import activity, reviews

DAY = 86400
ARRIVALS = "arrival_id bigint, delivery_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_late_ratings_revise_their_day(spark):
    arrivals = spark.createDataFrame(
        [(1, 1, 1, 7, 4.0, 0), (2, 1, 2, 7, 2.0, DAY), (3, 2, 3, 7, 1.0, DAY - 1), (4, 3, 3, 7, 1.0, DAY - 1)]
        + [(5, 3, 1, 7, None, 0), (6, 3, 1, 7, 5.0, None), (7, 3, 1, 7, 5.0, -(2**63)), (8, 3, 1, 7, 5.0, 2**62)],
        ARRIVALS,
    )
    first, second = date(1970, 1, 1), date(1970, 1, 2)
    assert rows(activity.daily_rating_revisions(arrivals)) == [
        (1, first, 1, 1, 4.0),
        (1, second, 1, 1, 2.0),
        (2, first, 1, 2, 2.5),
        (3, first, 1, 3, 2.0),
    ]


def test_retention_counts_each_user_once_a_month(spark):
    january, february, next_january = 5 * DAY, 40 * DAY, 370 * DAY
    ratings = [(1, 3.0, january), (1, 3.0, january), (1, 2.0, next_january), (2, 4.0, january), (3, 4.0, february)]
    ratings += [(3, 4.0, 0), (2, None, february), (2, 1.0, None)]
    got = rows(activity.rater_retention(spark.createDataFrame(ratings, "user_id bigint, rating double, ts bigint")))
    assert got == [(date(1970, 1, 1), 0, 2, 1.0), (date(1970, 1, 1), 12, 1, 0.5), (date(1970, 2, 1), 0, 1, 1.0)]


def test_phrases_are_words_with_only_spaces_between(spark):
    # Made-up comments.
    comments = [(1, "Nhân  viên tốt, phòng sạch", "A"), (2, "nhân viên 5 tốt the end", "A"), (None, "nhân viên", "A"), (3, None, "B"), (4, "one", None)]
    table = spark.createDataFrame(comments, "id bigint, comment string, category string")
    stopwords = spark.createDataFrame([("the",), ("phòng sạch",)], "sw string")
    assert rows(reviews.category_phrases(table, stopwords)) == [("A", "nhân viên", 2), ("A", "viên tốt", 1)]


def test_landed_ratings_need_no_time(spark, scratch):
    # Made-up landed lines, some deliberately malformed.
    lines = [("a/movies.txt", 1, "7,Old,Drama"), ("b/movies.txt", 1, "7, New ,Drama"), ("b/movies.txt", 2, "8,Unrated,Drama")]
    lines += [("a/ratings_1.txt", i, t) for i, t in enumerate(["1,7,4.0", "x,7,2.0,soon", "1,7", "1,9,5", "1,7,four,3", " "])]
    table = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "line_id bigint, path string, line_no bigint, line string")
    table.write.parquet(os.path.join(scratch, "landed_lines.parquet"))
    assert rows(ingest.landed_movie_ratings(spark, scratch)) == [(7, "New", 3.0, 2), (8, "Unrated", 0.0, 0), (9, "", 5.0, 1)]


def test_a_late_rating_never_replaces_a_newer_one(spark, scratch):
    tables, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")

    def deliver(arrivals):
        spark.createDataFrame(arrivals, ARRIVALS).coalesce(1).write.mode("append").parquet(f"{tables}/rating_arrivals.parquet")
        return rows(streams.stream_current_ratings(spark, tables, work))

    assert deliver([(1, 1, 1, 7, 4.0, 50), (2, 1, 2, 7, 1.0, None), (3, 1, 3, 7, None, 9)]) == [(1, 7, 4.0, 50), (2, 7, 1.0, None)]
    assert deliver([(4, 2, 1, 7, 2.0, 40), (5, 2, 2, 7, 3.0, 1)]) == [(1, 7, 4.0, 50), (2, 7, 3.0, 1)]
    assert deliver([(6, 3, 1, 7, 5.0, 50), (7, 3, 1, 7, 4.5, 50)]) == [(1, 7, 4.5, 50), (2, 7, 3.0, 1)]
