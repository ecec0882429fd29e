"""How the ratings of a movie develop: what was known before each rating, busy periods, and the trend of the mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.time import utc_date, utc_year
from ratelens.operators.aggregates import mean, rating_totals
from ratelens.operators.joins import bounded_broadcast
from ratelens.operators.reuse import materialize
from ratelens.operators.timelines import DAY, join_intervals, time_bucket, with_prior_totals


def timed_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a rating and a time; a time of 0 means missing."""
    return ratings.where(F.col("rating").isNotNull() & (F.col("ts") != 0)).select("user_id", "movie_id", "rating", "ts")


def ratings_with_prior_mean(ratings: DataFrame) -> DataFrame:
    """Each timed rating with the count and mean of the movie's ratings before it, so that a model can learn without seeing later ones.

    Columns: ``user_id, movie_id, rating, ts, prior_avg, prior_n``; ``prior_avg`` is null for a movie's first ratings.
    """
    known = with_prior_totals(timed_ratings(ratings), "movie_id", "ts", "rating")
    return known.select("user_id", "movie_id", "rating", "ts", mean("prior_sum", "prior_n").alias("prior_avg"), "prior_n")


def busy_periods(rated: DataFrame, seconds: int = DAY, least: int = 5, times: int = 3) -> DataFrame:
    """Periods in which a movie is rated at least ``times`` as often as over the whole time of the table: ``movie_id, period_start, period_end``.

    A stretch of ``seconds`` that begins with a rating is busy if it holds ``least`` ratings and that many times the movie's usual number; busy stretches
    that overlap or touch make up a period. ``period_end`` is the first second after it.
    """
    span = rated.agg(F.max("ts").cast("decimal(20,0)") - F.min("ts")).first()[0] or 0

    def is_busy(held: Column) -> Column:
        often = held.cast("decimal(18,0)") * F.lit(span) >= F.col("n_all").cast("decimal(18,0)") * F.lit(times * seconds)
        return (held >= least) & often

    # A stretch reaches at most into the next bucket, so where both together hold too little, no stretch is busy.
    bucket = time_bucket(F.col("ts"), seconds)
    sizes = rated.groupBy("movie_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_bucket"))
    of_movie = Window.partitionBy("movie_id").orderBy("bucket")
    n_next = F.when(F.lead("bucket").over(of_movie) == F.col("bucket") + 1, F.lead("n_bucket").over(of_movie)).otherwise(0)
    whole = of_movie.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = sizes.withColumn("n_next", n_next).withColumn("n_all", F.sum("n_bucket").over(whole))
    likely = materialize(sizes.where(is_busy(F.col("n_bucket") + F.col("n_next"))).drop("n_next"))
    reached = likely.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_bucket", F.col("bucket") + F.col("later"))
    moments = rated.select("movie_id", "ts", bucket.alias("_bucket")).join(bounded_broadcast(reached), ["movie_id", "_bucket"])
    moments = moments.groupBy("movie_id", "bucket", "n_bucket", "n_all", "later", "ts").agg(F.count(F.lit(1)).alias("n"))
    # As a stretch begins later, it loses ratings of its own bucket and gains those of the next one: a running sum, however many it holds.
    before = Window.partitionBy("movie_id", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    change = F.sum(F.when(F.col("later") == 1, F.col("n")).otherwise(-F.col("n"))).over(before)
    counted = moments.withColumn("at", F.pmod("ts", F.lit(seconds))).withColumn("held", F.col("n_bucket") + F.coalesce(change, F.lit(0)))
    busy = counted.where((F.col("later") == 0) & is_busy(F.col("held")))
    # Stretches that begin in one bucket overlap, so only their first and last beginnings matter.
    parts = busy.groupBy("movie_id", "bucket").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    apart = F.coalesce((F.col("first") - F.lag("last").over(of_movie) > seconds).cast("int"), F.lit(1))
    periods = parts.withColumn("apart", apart).withColumn("period", F.sum("apart").over(of_movie)).groupBy("movie_id", "period")
    return periods.agg(F.min("first").alias("period_start"), (F.max("last") + seconds).alias("period_end")).drop("period")


def ratings_in_busy_periods(ratings: DataFrame) -> DataFrame:
    """Timed ratings given in a busy period of their movie, to look into campaigns.

    Columns: ``user_id, movie_id, rating, ts, period_start, period_end``.
    """
    rated = timed_ratings(ratings)
    return join_intervals(rated, busy_periods(rated), "movie_id", "ts", "period_start", "period_end").select(
        "user_id", "movie_id", "rating", "ts", "period_start", "period_end"
    )


def movie_rating_trend(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Count and mean of each movie's ratings over the last ``days`` UTC days, for every day on which it was rated.

    Ratings are reduced to one row for each movie and day before any window. Columns: ``movie_id, day, avg_30_days, n_30_days`` (named for ``days``).
    """
    dated = timed_ratings(ratings).where(utc_year("ts").between(1, 9999))
    daily = rating_totals(dated, ["movie_id", utc_date("ts").alias("day")])
    recent = Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    summed = daily.select("movie_id", "day", F.sum("rating_sum").over(recent).alias("total"), F.sum("n_ratings").over(recent).alias("n"))
    return summed.select("movie_id", "day", mean("total", "n").alias(f"avg_{days}_days"), F.col("n").alias(f"n_{days}_days"))
