"""Running totals and interval joins over time that stay spread out when one key holds a large share of the rows.

Times are whole seconds. Rows are dealt by key and bucket of time, so no task holds all rows of a key; what must pass from
bucket to bucket is one row for each key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.joins import bounded_broadcast
from ratelens.operators.reuse import materialize

DAY = 86_400


def time_bucket(time: Column, seconds: int = DAY) -> Column:
    """Number of the bucket that holds a time; whole-number arithmetic that no 64-bit time overflows."""
    return F.call_function("div", time, F.lit(seconds)) - F.when(time % seconds < 0, 1).otherwise(0)


def with_prior_totals(rows: DataFrame, key: str, time: str, value: str, seconds: int = DAY) -> DataFrame:
    """Add ``prior_n`` and ``prior_sum``: count and sum of ``value`` over the rows of the same key with a lower time.

    Rows of equal time don't count for each other. ``prior_sum`` is null where nothing came before. Keys and times must not be null.
    """
    dealt = rows.withColumn("_bucket", time_bucket(F.col(time), seconds)).withColumn("_at", F.pmod(F.col(time), F.lit(seconds)))
    totals = dealt.groupBy(key, "_bucket").agg(F.count(value).alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_bucket", F.sum("_n").over(earlier).alias("_n"), F.sum("_sum").over(earlier).alias("_sum"))
    inside = Window.partitionBy(key, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    joined = dealt.join(carried, [key, "_bucket"])
    found_n, found_sum = F.count(value).over(inside), F.sum(value).over(inside)
    joined = joined.withColumn("prior_n", F.coalesce("_n", F.lit(0)) + found_n)
    joined = joined.withColumn("prior_sum", F.coalesce(F.col("_sum") + found_sum, F.col("_sum"), found_sum))
    return joined.drop("_bucket", "_at", "_n", "_sum")


def join_intervals(rows: DataFrame, intervals: DataFrame, key: str, time: str, start: str, end: str, seconds: int = DAY) -> DataFrame:
    """Rows joined to the intervals of their key that hold their time, from ``start`` on and before ``end``.

    Both sides meet by key and bucket: an interval is repeated for each bucket it touches, a row has one bucket. A row in several intervals is
    repeated, one in none is dropped. Few intervals are sent to the rows, which then aren't shuffled.
    """
    last = time_bucket(F.col(end) - 1, seconds)
    touched = intervals.where(F.col(start) < F.col(end)).withColumn("_bucket", F.explode(F.sequence(time_bucket(F.col(start), seconds), last)))
    dealt = rows.withColumn("_bucket", time_bucket(F.col(time), seconds))
    met = dealt.join(bounded_broadcast(materialize(touched)), [key, "_bucket"]).where((F.col(time) >= F.col(start)) & (F.col(time) < F.col(end)))
    return met.drop("_bucket")
