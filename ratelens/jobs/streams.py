"""Streaming jobs over a folder of tables: each table is read as a file stream.

Each job takes in what has arrived, stops, and returns the resulting table. Called
again with the same ``work_dir`` it goes on where it stopped, so a scheduled job
reads every file once. Without ``work_dir`` it starts from the beginning in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.session import work_path
from ratelens.streaming import jobs as S
from ratelens.streaming import sittings
from ratelens.tables import LANDED_TABLE, read_table, table_path

# A backlog is taken in by micro-batches of at most so many files.
FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return S.table_stream(spark, table_path(folder, name), FILES_PER_BATCH)


def stream_ingest_ratings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rating lines streamed from the landed lines into a typed table, rejects set aside."""
    base = work_dir or work_path(spark, "stream_ingest_ratings")
    lines = _stream(spark, tables_dir, LANDED_TABLE)
    S.run_until_drained(S.ingest_ratings_stream(lines, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"))
    return S.read_batches(spark, f"{base}/table")


def stream_movie_ratings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running mean and count per listed movie over the ratings stream."""
    base = work_dir or work_path(spark, "stream_movie_ratings")
    ratings, movies = _stream(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies")
    S.run_until_drained(S.movie_ratings_stream(ratings, movies, f"{base}/result", f"{base}/checkpoint"))
    return S.read_published(spark, f"{base}/result")


def stream_current_ratings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each user's current rating per movie over the stream of rating arrivals."""
    base = work_dir or work_path(spark, "stream_current_ratings")
    arrivals = _stream(spark, tables_dir, "rating_arrivals")
    S.run_until_drained(S.current_ratings_stream(arrivals, f"{base}/result", f"{base}/checkpoint"))
    return S.read_published(spark, f"{base}/result")


def stream_yearly_ratings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running mean and count per UTC year over the ratings stream."""
    base = work_dir or work_path(spark, "stream_yearly_ratings")
    ratings = _stream(spark, tables_dir, "ratings")
    S.run_until_drained(S.yearly_ratings_stream(ratings, f"{base}/result", f"{base}/checkpoint"))
    return S.read_published(spark, f"{base}/result")


def stream_reviews_per_category(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running review-row count per category over the reviews stream."""
    base = work_dir or work_path(spark, "stream_reviews_per_category")
    reviews = _stream(spark, tables_dir, "reviews")
    S.run_until_drained(S.reviews_per_category_stream(reviews, f"{base}/result", f"{base}/checkpoint"))
    return S.read_published(spark, f"{base}/result")


def stream_review_tokens(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Token rows appended as reviews stream in, stopwords removed."""
    base = work_dir or work_path(spark, "stream_review_tokens")
    reviews, stopwords = _stream(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "stopwords")
    S.run_until_drained(S.review_tokens_stream(reviews, stopwords, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def late_rating_windows(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily count and mean per movie over the ratings stream, with a two-day watermark.

    Days that may still get ratings are included as they stand.
    """
    base = work_dir or work_path(spark, "late_rating_windows")
    ratings = _stream(spark, tables_dir, "ratings")
    S.run_until_drained(S.late_rating_windows(ratings, f"{base}/result", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/result").unionByName(S.open_rating_windows(spark, f"{base}/checkpoint"))


def stream_rating_sessions(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Sittings in which a user rates one movie after another, over the stream of rating arrivals."""
    base = work_dir or work_path(spark, "stream_rating_sessions")
    arrivals = _stream(spark, tables_dir, "rating_arrivals")
    S.run_until_drained(sittings.rating_sessions_stream(arrivals, f"{base}/result", f"{base}/checkpoint"))
    return sittings.read_rating_sessions(spark, f"{base}/result")


def stream_rating_bursts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Users who rated three movies within ten minutes, each reported once, over the stream of rating arrivals."""
    base = work_dir or work_path(spark, "stream_rating_bursts")
    arrivals = _stream(spark, tables_dir, "rating_arrivals")
    S.run_until_drained(sittings.timely_arrivals_stream(arrivals, f"{base}/timely", f"{base}/deliveries", f"{base}/timely-checkpoint"))
    timely = S.table_stream(spark, f"{base}/timely", FILES_PER_BATCH)
    S.run_until_drained(sittings.rating_bursts_stream(timely, f"{base}/result", f"{base}/checkpoint"))
    return spark.read.schema("user_id long, burst_ts long").parquet(f"{base}/result")
