"""Data quality checks over ratings, users and reviews.

These tables tell a data team what the analyses silently drop or merge:
ratings of unlisted users or movies, odd rating values, repeated rows,
occupation ids without a name, non-standard review labels and comments
copied across review ids. Exact repeats are found with one grouping on all
columns, whose partial aggregation collapses even a very large group of
copies on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.joins import bounded_broadcast, dimension_join

# Review labels the project expects, exactly as written.
CATEGORIES = (
    "GENERAL",
    "COMFORT",
    "CLEANLINESS",
    "QUALITY",
    "DESIGN&FEATURES",
    "PRICES",
    "MISCELLANEOUS",
    "STYLE&OPTIONS",
)
ASPECTS = ("HOTEL", "ROOMS", "SERVICE", "LOCATION", "FACILITIES", "FOOD&DRINKS", "ROOM_AMENITIES")
SENTIMENTS = ("positive", "negative", "neutral")

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts", "source_file")
REVIEW_COLUMNS = ("id", "comment", "category", "aspect", "sentiment")
# Rows among which one task looks for repeats, about.
ROWS_PER_TASK = 1_000_000
LOWEST_RATING, HIGHEST_RATING, RATING_STEP = 0.5, 5.0, 0.5


def orphan_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows whose user or movie is not listed, with a flag for each.

    Columns: ``user_id, movie_id, rating, ts, source_file, unknown_user, unknown_movie``.
    """
    known_users = users.select("user_id", F.lit(True).alias("_user"))
    known_movies = movies.select("movie_id", F.lit(True).alias("_movie"))
    flagged = dimension_join(ratings.select(*RATING_COLUMNS), known_users, "user_id", "left")
    flagged = dimension_join(flagged, known_movies, "movie_id", "left", keys_from=ratings)
    return flagged.select(
        *RATING_COLUMNS,
        F.col("_user").isNull().alias("unknown_user"),
        F.col("_movie").isNull().alias("unknown_movie"),
    ).where(F.col("unknown_user") | F.col("unknown_movie"))


def rating_quality_summary(ratings: DataFrame) -> DataFrame:
    """Per source file: rows, null / out-of-range / off-step ratings, null / zero ts, exact repeats.

    Rows are first grouped on all five columns (nulls equal); every check is
    a function of those columns, so each count is a weighted sum over the
    distinct rows and the repeats are ``rows - distinct rows``. Hardly any
    row repeats another, so grouping before the shuffle would only fill
    memory: rows are dealt first, to more tasks the more there are.
    Columns: ``source_file, n_rows, n_null_rating, n_out_of_range, n_off_step,
    n_null_ts, n_zero_ts, n_repeats``.
    """
    tasks = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), ratings.count() // ROWS_PER_TASK + 1)
    distinct_rows = ratings.repartition(tasks, *RATING_COLUMNS).groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    r, ts, copies = F.col("rating"), F.col("ts"), F.col("copies")
    in_range = (r >= LOWEST_RATING) & (r <= HIGHEST_RATING)
    off_step = in_range & (r / RATING_STEP != F.floor(r / RATING_STEP))

    def weighted(cond) -> F.Column:
        return F.sum(F.when(cond, copies).otherwise(F.lit(0)))

    return distinct_rows.groupBy("source_file").agg(
        F.sum(copies).alias("n_rows"),
        weighted(r.isNull()).alias("n_null_rating"),
        weighted(r.isNotNull() & ~in_range).alias("n_out_of_range"),
        weighted(off_step).alias("n_off_step"),
        weighted(ts.isNull()).alias("n_null_ts"),
        weighted(ts == 0).alias("n_zero_ts"),
        F.sum(copies - 1).alias("n_repeats"),
    )


def repeated_rating_pairs(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id) pairs with two or more rows, with how often and over what time.

    The distinct ratings of a pair are few and collected as a set, which takes one shuffle; a distinct count takes two.
    Columns: ``user_id, movie_id, n_rows, n_distinct_ratings, first_ts, last_ts``.
    """
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.size(F.collect_set("rating")).cast("long").alias("n_distinct_ratings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("n_rows") >= 2)
    )


def unknown_occupations(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Occupation ids held by users but not listed (null its own row), with the users holding each.

    Columns: ``occupation_id, n_users``.
    """
    held = users.groupBy("occupation_id").agg(F.count(F.lit(1)).alias("n_users"))
    listed = bounded_broadcast(occupations.select("occupation_id"))
    return held.join(listed, "occupation_id", "left_anti")


def review_label_audit(reviews: DataFrame) -> DataFrame:
    """Counts of review rows per problem; all eleven problems always present.

    Problems: null_id, null_comment, empty_comment, null_category,
    odd_category, null_aspect, odd_aspect, null_sentiment, odd_sentiment,
    repeat (rows minus distinct rows) and all_rows. Columns: ``problem, n_rows``.
    """
    distinct_rows = reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")

    def weighted(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, copies).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    def odd(name: str, allowed: tuple[str, ...]) -> F.Column:
        c = F.col(name)
        return c.isNotNull() & ~c.isin(*allowed)

    checks = {
        "null_id": F.col("id").isNull(),
        "null_comment": F.col("comment").isNull(),
        "empty_comment": F.col("comment") == F.lit(""),
        "null_category": F.col("category").isNull(),
        "odd_category": odd("category", CATEGORIES),
        "null_aspect": F.col("aspect").isNull(),
        "odd_aspect": odd("aspect", ASPECTS),
        "null_sentiment": F.col("sentiment").isNull(),
        "odd_sentiment": odd("sentiment", SENTIMENTS),
    }
    totals = distinct_rows.agg(
        *[weighted(cond).alias(name) for name, cond in checks.items()],
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("bigint").alias("repeat"),
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("all_rows"),
    )
    names = [*checks.keys(), "repeat", "all_rows"]
    stack = "stack({}, {}) as (problem, n_rows)".format(len(names), ", ".join(f"'{n}', `{n}`" for n in names))
    return totals.selectExpr(stack)


def copied_comments(reviews: DataFrame) -> DataFrame:
    """Comment texts found under two or more distinct review ids.

    Only rows with an id and a non-empty comment count. Columns: ``comment, n_ids, n_rows``.
    """
    usable = reviews.where(F.col("id").isNotNull() & F.col("comment").isNotNull() & (F.col("comment") != ""))
    return (
        usable.groupBy("comment")
        .agg(F.count_distinct("id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_ids") >= 2)
    )
