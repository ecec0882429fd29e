"""How ratings come in over time: revisions by late deliveries, rows sent again, raters who stay and how many they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.time import utc_date, utc_year
from ratelens.operators.aggregates import mean


def _dated(ratings: DataFrame) -> DataFrame:
    """Rows with a rating and a time in the years 1 to 9999."""
    return ratings.where(F.col("rating").isNotNull() & utc_year("ts").between(1, 9999))


def daily_rating_revisions(arrivals: DataFrame) -> DataFrame:
    """Count and mean of each UTC day's ratings as known after every delivery that brought some.

    Deliveries are reduced to one row per day before they are added up, so a day's history is short however many ratings it has.
    Columns: ``delivery_no, day, n_new, n_ratings, avg_rating``.
    """
    brought = _dated(arrivals).groupBy("delivery_no", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_new"), F.sum("rating").alias("new_sum")
    )
    so_far = Window.partitionBy("day").orderBy("delivery_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = brought.withColumn("n_ratings", F.sum("n_new").over(so_far)).withColumn("rating_sum", F.sum("new_sum").over(so_far))
    return known.select("delivery_no", "day", "n_new", "n_ratings", mean("rating_sum", "n_ratings").alias("avg_rating"))


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Of the users who first rated in the same UTC month, how many rate again in each later month.

    A time of 0 means missing. Each user is reduced to a set of months on the map side, so prolific users cost no more than others.
    Columns: ``cohort_month, months_later, n_users, share``.
    """
    rated = _dated(ratings).where("ts <> 0")
    month = utc_year("ts") * 12 + F.month(utc_date("ts")) - 1
    users = rated.groupBy("user_id").agg(F.collect_set(month).alias("months")).withColumn("first", F.array_min("months"))
    active = users.select("first", F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("n_users"))
    # Everyone is active in the first month, so its count is the largest.
    cohort = F.max("n_users").over(Window.partitionBy("first"))
    return counts.select(_first_day(F.col("first")).alias("cohort_month"), "months_later", "n_users", (F.col("n_users") / cohort).alias("share"))


def delivery_changes(arrivals: DataFrame) -> DataFrame:
    """What each delivery shares with the one before it and what only one of them holds, repeats counted.

    Every row counts for its own delivery and for the comparison with the next, so one grouping finds common rows and both differences.
    Deliveries without one numbered just before them are not compared. Nulls equal each other.
    Columns: ``delivery_no, user_id, movie_id, rating, ts, n_both, n_only_before, n_only_now``.
    """
    values = ["user_id", "movie_id", "rating", "ts"]
    sides = arrivals.select(*values, F.explode(F.array(F.lit(0), F.lit(1))).alias("before"), "delivery_no")
    sides = sides.withColumn("delivery_no", F.col("delivery_no") + F.col("before"))
    counts = sides.groupBy("delivery_no", *values).agg(F.sum("before").alias("before"), F.sum(1 - F.col("before")).alias("now"))
    numbers = arrivals.select("delivery_no").distinct()
    compared = numbers.join(numbers.select((F.col("delivery_no") + 1).alias("delivery_no")), "delivery_no", "left_semi")
    both = F.least("before", "now")
    return counts.join(compared, "delivery_no", "left_semi").select(
        "delivery_no", *values, both.alias("n_both"), (F.col("before") - both).alias("n_only_before"), (F.col("now") - both).alias("n_only_now")
    )


def daily_rater_sketches(ratings: DataFrame, log_size: int = 14) -> DataFrame:
    """A small summary of who rated on each UTC day: ``day`` and ``raters``, a HyperLogLog sketch of up to ``2 ** log_size`` bytes.

    Sketches of several days merge into one for all of them, in which a user counts once. A time of 0 means missing.
    """
    rated = _dated(ratings).where("ts <> 0")
    return rated.groupBy(utc_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", log_size).alias("raters"))


def estimated_raters(sketches: DataFrame, period: Column) -> DataFrame:
    """About how many different users rated in each ``period``, an expression over the ``day`` of the sketches."""
    return sketches.groupBy(period).agg(F.hll_sketch_estimate(F.hll_union_agg("raters")).cast("double").alias("est_raters"))


def monthly_rater_estimates(sketches: DataFrame) -> DataFrame:
    """Estimated raters of each calendar month. Columns: ``month`` (its first day), ``est_raters``."""
    return estimated_raters(sketches, F.trunc("day", "month").alias("month"))
