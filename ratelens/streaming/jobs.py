"""Structured Streaming jobs: ingest, running aggregates, token appends and late-data windows.

Every query keeps its progress in a checkpoint folder, so stopping and
restarting with the same folder neither loses nor repeats input:

* appends of parsed rows go through ``foreachBatch`` into one folder per
  micro-batch id, written with ``overwrite``; a batch replayed after a failure
  rewrites its own folder instead of adding a second copy;
* running aggregates keep (sum, count) per key in the state store and publish
  the complete result after each micro-batch as a version of its own, so
  readers always find a whole result;
* the token table uses the file sink, whose commit log makes appends exactly-once.

Sources are file streams: every new file dropped in a folder (matching a name
pattern) is picked up once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratelens.functions.time import utc_year
from ratelens.operators.aggregates import counted, mean
from ratelens.operators.partitioning import spread
from ratelens.plans import reviews as V
from ratelens.sources import landed as L

BATCH_COLUMN = "batch_id"
# Seconds since 1970 of the years 1 to 9999; other values of ``ts`` are no dates.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def file_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files in ``folder`` whose names match ``file_pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a Parquet table: a folder of part files, or a single file.

    A folder is streamed as it is, so files added to it later arrive as new
    input. A single file is streamed from its parent folder with a name filter.
    """
    static = spark.read.parquet(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        folder = path.rstrip("/").rsplit("/", 1)[0]
        return file_stream(spark, folder, name, static.schema, max_files_per_trigger)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows appended by :func:`ingest_ratings_stream`, without the batch folder column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


# ---------------------------------------------------------------- ingest


def ingest_ratings_stream(
    landed: DataFrame, table_path: str, quarantine_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Parse landed rating lines as they arrive; append typed rows and set rejects aside.

    ``landed`` is a stream of ``(line_id, path, line_no, line)``. Loaded lines go
    to ``table_path`` and rejected ones (with their reason) to ``quarantine_path``,
    each micro-batch into its own ``batch_id=<n>`` folder.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch of a few files is parsed on all cores.
        classified = L.classify(spread(batch), L.RATINGS).persist()
        typed = ["path", "line_no", "user_id", "movie_id", "rating", "ts"]
        loaded = classified.where(F.col("status") == L.LOADED).select(*typed)
        rejected = classified.where(F.col("status").isin(L.TOO_FEW_FIELDS, L.BAD_NUMBER)).select(
            "line_id", "path", "line_no", "line", F.col("status").alias("reason")
        )
        loaded.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH_COLUMN}={batch_id}")
        classified.unpersist()

    writer = landed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------- running aggregates


def publish_running(
    aggregated: DataFrame,
    result_path: str,
    checkpoint_path: str,
    finish: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a streaming aggregate in state and publish ``finish(result)`` per batch under ``result_path``.

    Each result is written to a new folder and then listed as published;
    :func:`read_published` reads the latest. Earlier versions stay.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = f"version-{batch_id}-{uuid.uuid4().hex}"
        finish(batch).write.parquet(f"{result_path}/{version}")
        listed = batch.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias(BATCH_COLUMN), F.lit(version).alias("version"))
        listed.coalesce(1).write.mode("append").parquet(f"{result_path}/published")

    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_published(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest complete result of a running aggregate."""
    latest = spark.read.parquet(f"{result_path}/published").orderBy(F.desc(BATCH_COLUMN), "version").first()
    return spark.read.parquet(f"{result_path}/{latest.version}")


def running_rating_totals(ratings: DataFrame, *keys) -> DataFrame:
    """Streaming (sum, count) of non-null ratings per key."""
    return counted(ratings).groupBy(*keys).agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_ratings"))


def current_ratings_stream(
    arrivals: DataFrame, result_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Each user's current rating per movie: the one with the latest time, whatever order they arrive in.

    A missing time is earlier than any other. At equal times the later delivery counts, then the higher arrival id.
    """
    newest = F.max(F.struct("ts", "delivery_no", "arrival_id", "rating")).alias("newest")
    current = arrivals.where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id").agg(newest)

    def finish(rows: DataFrame) -> DataFrame:
        return rows.select("user_id", "movie_id", "newest.rating", "newest.ts")

    return publish_running(current, result_path, checkpoint_path, finish, available_now)


def movie_ratings_stream(
    ratings: DataFrame, movies: DataFrame, result_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Running mean and count per listed movie; titles are joined to the totals on publish."""
    titles = movies.select("movie_id", "title")

    def finish(totals: DataFrame) -> DataFrame:
        return totals.join(titles, "movie_id").select(
            "movie_id", "title", mean("rating_sum", "n_ratings").alias("avg_rating"), "n_ratings"
        )

    return publish_running(running_rating_totals(ratings, "movie_id"), result_path, checkpoint_path, finish, available_now)


def yearly_ratings_stream(
    ratings: DataFrame, result_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Running mean and count per UTC year; late rows still count in their own year."""
    dated = ratings.where(F.col("ts").isNotNull())

    def finish(totals: DataFrame) -> DataFrame:
        return totals.select("year", mean("rating_sum", "n_ratings").alias("avg_rating"), "n_ratings")

    totals = running_rating_totals(dated, utc_year("ts").alias("year"))
    return publish_running(totals, result_path, checkpoint_path, finish, available_now)


def reviews_per_category_stream(
    reviews: DataFrame, result_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of review rows with an id per category value."""
    counts = reviews.groupBy("category").agg(F.count("id").alias("cnt"))
    return publish_running(counts, result_path, checkpoint_path, lambda df: df, available_now)


# ---------------------------------------------------------------- token table


def review_tokens_stream(
    reviews: DataFrame, stopwords: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Tokenize arriving reviews and append the token rows (stopwords removed) to a Parquet table."""
    tokens = V.review_tokens(reviews, stopwords)
    writer = tokens.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start(table_path)


# ---------------------------------------------------------------- late data


def _window_columns(window: str, movie_id: str, rating_sum: str, n_ratings: str) -> list[Column]:
    return [
        F.col(movie_id).alias("movie_id"),
        F.col(f"{window}.start").alias("window_start"),
        F.col(f"{window}.end").alias("window_end"),
        F.col(n_ratings).alias("n_ratings"),
        mean(rating_sum, n_ratings).alias("avg_rating"),
    ]


def open_rating_windows(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Windows of a stopped :func:`late_rating_windows` stream that the watermark has not passed, as they stand.

    They are read from the stream's state, which stays as it is: a later start goes on adding to them.
    """
    state = spark.read.format("statestore").load(checkpoint_path)
    state = state.select(F.col("key.*"), F.col("value.sum").alias("rating_sum"), F.col("value.count").alias("n_ratings"))
    window, movie_id = state.columns[:2]
    return state.select(*_window_columns(window, movie_id, "rating_sum", "n_ratings"))


def late_rating_windows(
    ratings: DataFrame,
    result_path: str,
    checkpoint_path: str,
    delay: str = "2 days",
    window: str = "1 day",
    available_now: bool = True,
) -> StreamingQuery:
    """Daily count and mean per movie by event time, closed once the watermark passes.

    The event time is ``ts`` as a UTC timestamp. Rows arriving after the
    watermark (the latest event time seen minus ``delay``) has passed their
    window are dropped; each window is emitted once, when it closes. The
    watermark follows the largest event time seen, so a single row stamped
    far ahead of the others moves it forward for every later micro-batch.
    A ``ts`` outside the years 1 to 9999 counts as missing. Windows not yet
    closed are read with :func:`open_rating_windows`.
    Output columns: ``movie_id, window_start, window_end, n_ratings, avg_rating``.
    """
    dated = F.when(F.col("ts").between(FIRST_SECOND, LAST_SECOND), F.col("ts"))
    timed = counted(ratings).withColumn("event_time", F.timestamp_seconds(dated)).where(F.col("event_time").isNotNull())
    windows = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", window).alias("w"), "movie_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_ratings"))
        .select(*_window_columns("w", "movie_id", "rating_sum", "n_ratings"))
    )
    writer = windows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start(result_path)
