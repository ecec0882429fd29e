"""Aggregation operators: rating totals, segment totals and null-aware counts.

Means are carried as (sum, count) pairs so that they can be merged after a
join (for example per title or per genre) without averaging averages. Every
aggregate here is algebraic, so Spark computes a partial aggregate on each
map task before the shuffle and hot keys never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def counted(ratings: DataFrame, rating: str = "rating") -> DataFrame:
    """Ratings that count toward means: rows whose rating is not null."""
    return ratings.where(F.col(rating).isNotNull())


def rating_totals(
    ratings: DataFrame,
    keys: Sequence[str | Column],
    rating: str = "rating",
    sum_name: str = "rating_sum",
    count_name: str = "n_ratings",
) -> DataFrame:
    """Sum and count of non-null ratings per key."""
    return (
        counted(ratings, rating)
        .groupBy(*keys)
        .agg(F.sum(rating).alias(sum_name), F.count(rating).alias(count_name))
    )


def merge_totals(
    totals: DataFrame,
    keys: Sequence[str | Column],
    sum_name: str = "rating_sum",
    count_name: str = "n_ratings",
) -> DataFrame:
    """Re-aggregate (sum, count) pairs to a coarser key."""
    return totals.groupBy(*keys).agg(
        F.sum(sum_name).alias(sum_name), F.sum(count_name).alias(count_name)
    )


def mean(sum_col: str | Column, count_col: str | Column) -> Column:
    """sum / count, or null when the count is zero."""
    s = F.col(sum_col) if isinstance(sum_col, str) else sum_col
    n = F.col(count_col) if isinstance(count_col, str) else count_col
    return F.when(n > 0, s / n)


def exact_totals(ratings: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sum and count of non-null ratings per key, and ``exact_sum``, their sum in decimals.

    The order of rows changes the last digits of a sum of doubles, but not this one. Equal ratings are counted first, so few decimals are added. It is
    null where a rating has over ten decimals or is no ordinary number.
    """
    values = counted(ratings).groupBy(*keys, F.col("rating").alias("_value")).agg(F.count(F.lit(1)).alias("n_ratings"))
    decimal = F.col("_value").try_cast("decimal(20,10)")
    exact = F.when(decimal.cast("double") == F.col("_value"), decimal * F.col("n_ratings").try_cast("decimal(12,0)"))
    return merge_exact_totals(values.select("*", (F.col("_value") * F.col("n_ratings")).alias("rating_sum"), exact.alias("exact_sum")), values.columns[:-2])


def merge_exact_totals(totals: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Re-aggregate :func:`exact_totals` to a coarser key."""
    exact = F.when(F.count("exact_sum") == F.count(F.lit(1)), F.try_sum("exact_sum"))
    return totals.groupBy(*keys).agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n_ratings").alias("n_ratings"), exact.alias("exact_sum"))


def exact_mean() -> Column:
    """Mean of :func:`exact_totals`: equal means are the same double, however many ratings there are and in whatever order they came."""
    exact = F.col("exact_sum").try_cast("decimal(24,10)") / F.col("n_ratings").try_cast("decimal(14,0)")
    return F.when(F.col("n_ratings") > 0, F.coalesce(exact.cast("double"), F.col("rating_sum") / F.col("n_ratings")))


def segment_totals(
    ratings: DataFrame,
    keys: Sequence[str | Column],
    segment: str | Column,
    values: Iterable[str],
    rating: str = "rating",
) -> DataFrame:
    """One pass computing, per key, a (sum, count) pair for each segment value.

    Columns are ``sum_<i>`` and ``n_<i>`` for the i-th value. A key whose rows
    match no segment still gets a row with zero counts.
    """
    seg = F.col(segment) if isinstance(segment, str) else segment
    r = F.col(rating)
    aggs = []
    for i, value in enumerate(values):
        hit = F.when(seg == F.lit(value), r)
        aggs += [F.sum(hit).alias(f"sum_{i}"), F.count(hit).alias(f"n_{i}")]
    return counted(ratings, rating).groupBy(*keys).agg(*aggs)


def count_ids(df: DataFrame, keys: Sequence[str | Column], id_col: str = "id", name: str = "cnt") -> DataFrame:
    """Rows per key whose ``id_col`` is not null; a group of only null ids counts 0."""
    return df.groupBy(*keys).agg(F.count(id_col).alias(name))


def pivot_segments(
    stats: DataFrame, keys: Sequence[str], segment: str, values: Sequence[str], measure: str = "avg_rating"
) -> DataFrame:
    """Long (key, segment, measure) rows to one row per key with a column per segment value.

    The segment values are given, so Spark needs no pass to discover them. A
    single conditional aggregation (:func:`segment_totals`) is cheaper when
    the long form is not needed anyway.
    """
    return stats.groupBy(*keys).pivot(segment, list(values)).agg(F.first(measure))
