"""Sittings and bursts of single users, found in rating deliveries that arrive as a stream, partly late.

A row comes too late if its time lies more than ``keep`` seconds before the latest time of any earlier delivery. This is decided by
delivery number, so it doesn't depend on how the stream is cut into micro-batches. Everything older can be
settled, which bounds what is kept between micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ratelens.operators.joins import bounded_broadcast
from ratelens.operators.reuse import materialize
from ratelens.operators.timelines import DAY, time_bucket
from ratelens.streaming.jobs import BATCH_COLUMN, FIRST_SECOND, LAST_SECOND

KEEP = 30 * DAY
GAP = 1800
# Number of states that all users share when bursts are looked for, and the one for ratings without a user. A stream that goes on needs the same number.
USER_GROUPS, NO_USER = 4096, -1


def _folder(path: str, batch_id: int) -> str:
    """A micro-batch's own folder; a batch that runs again after a failure overwrites it."""
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def timely_rows(batch: DataFrame, batch_id: int, deliveries_path: str, keep: int) -> tuple[DataFrame, int | None]:
    """The rows of a micro-batch that have a rating and a time and don't come too late, and the earliest time that later rows can have.

    The latest time of each delivery so far is kept under ``deliveries_path``, one row for each delivery.
    """
    spark = batch.sparkSession
    latest = batch.where(F.col("rating").isNotNull()).groupBy("delivery_no").agg(F.max("ts").alias("latest"))
    if batch_id:
        latest = latest.unionByName(spark.read.parquet(_folder(deliveries_path, batch_id - 1)))
    latest.groupBy("delivery_no").agg(F.max("latest").alias("latest")).coalesce(1).write.mode("overwrite").parquet(_folder(deliveries_path, batch_id))
    # One row for each delivery, so one task can put them in order.
    known = spark.read.schema(latest.schema).parquet(_folder(deliveries_path, batch_id))
    earlier = Window.orderBy("delivery_no").rowsBetween(Window.unboundedPreceding, -1)
    limits = known.select("delivery_no", F.try_subtract(F.max("latest").over(earlier), F.lit(keep)).alias("_limit"))
    timed = batch.where(F.col("rating").isNotNull() & (F.col("ts") != 0)).join(bounded_broadcast(limits), "delivery_no")
    newest = limits.orderBy(F.desc("delivery_no")).first()
    return timed.where(F.coalesce(F.col("ts") >= F.col("_limit"), F.lit(True))).drop("_limit"), newest and newest["_limit"]


# ---------------------------------------------------------------- sittings


_PARTS = "user_id long, bucket long, first long, last long, n long, movies array<long>"
_SESSION_COLUMNS = "user_id long, session_start long, session_end long, n_ratings long, n_movies long"


def _with_session(parts: DataFrame, gap: int) -> DataFrame:
    """Number the sessions of each user: a part that begins more than ``gap`` seconds after the last one ended starts a new session."""
    of_user = Window.partitionBy("user_id").orderBy("bucket")
    apart = F.coalesce((F.col("first") - F.lag("last").over(of_user) > gap).cast("int"), F.lit(1))
    return parts.withColumn("_apart", apart).withColumn("session", F.sum("_apart").over(of_user)).drop("_apart")


def _sessions(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_ratings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("movies")))).cast("long").alias("n_movies"),
    ).drop("session")


def rating_sessions_stream(
    arrivals: DataFrame, result_path: str, checkpoint_path: str, gap: int = GAP, keep: int = KEEP, available_now: bool = True
) -> StreamingQuery:
    """Runs of a user's ratings with at most ``gap`` seconds between neighbours, kept up to date as deliveries arrive.

    Ratings are first summed up for each user and ``gap`` seconds of time, which always belong together; these parts are what is kept. Sessions that no
    later row can reach are written once and forgotten. :func:`read_rating_sessions` reads the finished and the open ones.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, horizon = timely_rows(batch, batch_id, f"{result_path}/deliveries", keep)
        parts = rows.groupBy("user_id", time_bucket(F.col("ts"), gap).alias("bucket")).agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.collect_set("movie_id").alias("movies")
        )
        if batch_id:
            parts = parts.unionByName(spark.read.schema(_PARTS).parquet(_folder(f"{result_path}/open", batch_id - 1)))
            parts = parts.groupBy("user_id", "bucket").agg(
                F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.array_distinct(F.flatten(F.collect_list("movies"))).alias("movies")
            )
        ends = F.max("last").over(Window.partitionBy("user_id", "session"))
        parts = materialize(_with_session(parts, gap).withColumn("settled", F.coalesce(ends + gap < F.lit(horizon).cast("long"), F.lit(False))))
        _sessions(parts.where("settled")).write.mode("overwrite").parquet(_folder(f"{result_path}/closed", batch_id))
        parts.where("not settled").drop("session", "settled").write.mode("overwrite").parquet(_folder(f"{result_path}/open", batch_id))
        spark.range(1).select(F.lit(batch_id).cast("long").alias("finished")).write.mode("append").parquet(f"{result_path}/batches")

    writer = arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_rating_sessions(spark: SparkSession, result_path: str, gap: int = GAP) -> DataFrame:
    """All sessions as of the last finished micro-batch of :func:`rating_sessions_stream`; fails before the first one."""
    last = spark.read.parquet(f"{result_path}/batches").agg(F.max("finished")).first()[0]
    closed = spark.read.schema(f"{_SESSION_COLUMNS}, {BATCH_COLUMN} long").parquet(f"{result_path}/closed").where(F.col(BATCH_COLUMN) <= last)
    still_open = _sessions(_with_session(spark.read.schema(_PARTS).parquet(_folder(f"{result_path}/open", last)), gap))
    return closed.drop(BATCH_COLUMN).unionByName(still_open)


# ---------------------------------------------------------------- bursts


def timely_arrivals_stream(arrivals: DataFrame, table_path: str, deliveries_path: str, checkpoint_path: str, keep: int = KEEP, available_now: bool = True) -> StreamingQuery:
    """Append the rows that don't come too late to a table, which further streams can read."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, _ = timely_rows(batch, batch_id, deliveries_path, keep)
        rows.select("user_id", "movie_id", "ts").write.mode("overwrite").parquet(_folder(table_path, batch_id))

    writer = arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def first_burst(times: list[int], movies: list[int], n_movies: int, seconds: int) -> int | None:
    """The last time of a first set of ratings of ``n_movies`` different movies within ``seconds``, if there is one; times ascend."""
    held: dict[int, int] = {}
    start = 0
    for time, movie in zip(times, movies):
        held[movie] = held.get(movie, 0) + 1
        while time - times[start] > seconds:
            held[movies[start]] -= 1
            if not held[movies[start]]:
                del held[movies[start]]
            start += 1
        if len(held) >= n_movies:
            return time
    return None


def rating_bursts_stream(
    timely: DataFrame, result_path: str, checkpoint_path: str, n_movies: int = 3, seconds: int = 600, keep: int = KEEP, available_now: bool = True
) -> StreamingQuery:
    """Report each user once who rates ``n_movies`` different movies within ``seconds``: ``user_id, burst_ts``.

    Users share states, a fixed number of them, so that many users don't take as many calls. Until a user is reported, the state holds the times and movies
    that a later row could still complete to a burst, and a timer drops them when none can; afterwards only the fact is kept, for good.
    """

    def look(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        reported, *held = state.get if state.exists else ([], [], [], [])
        parts = [np.array(held, dtype=np.int64)]
        if not state.hasTimedOut:
            parts += [batch[["user_id", "ts", "movie_id"]].to_numpy(dtype=np.int64).T for batch in batches]
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, ~np.isin(rows[0], np.array(reported, dtype=np.int64))]
        users, times, movies = rows = rows[:, np.lexsort(rows[::-1])]
        # Only users with so many ratings within the time can have a burst.
        first = slice(0, max(0, len(users) - n_movies + 1))
        close = (users[n_movies - 1 :] == users[first]) & (times[n_movies - 1 :] - times[first] <= seconds)
        likely = np.unique(users[first][close])
        found = {}
        for user, low, high in zip(likely.tolist(), np.searchsorted(users, likely), np.searchsorted(users, likely, side="right")):
            end = first_burst(times[low:high].tolist(), movies[low:high].tolist(), n_movies, seconds)
            if end is not None:
                found[user] = end
        # Later rows are at most this much older than the latest one of an earlier micro-batch.
        oldest = state.getCurrentWatermarkMs() // 1000 - seconds
        rows = rows[:, (times >= oldest) & ~np.isin(users, np.array(list(found), dtype=np.int64))]
        again = np.all(rows[:, 1:] == rows[:, :-1], axis=0)
        rows = np.delete(rows, np.flatnonzero(again), axis=1)
        if reported or found or rows.size:
            state.update(([*reported, *found], *rows.tolist()))
        elif state.exists:
            state.remove()
        if rows.size:
            newest = min(int(rows[1].max()), LAST_SECOND)
            state.setTimeoutTimestamp(max((newest + seconds + 1) * 1000, state.getCurrentWatermarkMs() + 1000))
        if found:
            yield pd.DataFrame({"user_id": [None] if key[0] == NO_USER else list(found), "burst_ts": list(found.values())})

    event_time = F.timestamp_seconds(F.greatest(F.lit(FIRST_SECOND), F.least(F.lit(LAST_SECOND), "ts")))
    # Twice the time for late rows: deliveries may be cut into several micro-batches, and none of their rows may be lost.
    user = F.coalesce("user_id", F.lit(0)).alias("user_id")
    group = F.when(F.col("user_id").isNull(), NO_USER).otherwise(F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS))).alias("users")
    rows = timely.where("movie_id is not null").select(group, user, "movie_id", "ts", event_time.alias("event_time")).withWatermark("event_time", f"{2 * keep} seconds")
    held = "reported array<long>, users array<long>, times array<long>, movies array<long>"
    bursts = rows.groupBy("users").applyInPandasWithState(look, "user_id long, burst_ts long", held, "append", GroupStateTimeout.EventTimeTimeout)
    writer = bursts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start(result_path)
