"""Ingest jobs over the landed raw lines of a folder (``landed_lines``).

Each typed-table job parses its file kind once and stores the lines by
status, so the typed rows and the quarantine of rejected lines (with path and
line number) come from the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.jobs._io import stored_table
from ratelens.session import work_path
from ratelens.operators.partitioning import spread
from ratelens.plans import ratings as R
from ratelens.sources import landed as L
from ratelens.sources.text_files import read_landed_files
from ratelens.tables import LANDED_TABLE, read_table, table_path


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_TABLE)


def split_by_status(spark: SparkSession, landed: DataFrame, fmt: L.LineFormat, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``fmt``'s lines once and store them under ``path`` by status; return (loaded, rejected).

    One scan and one parse write every non-blank line into ``status=<status>``
    folders; the typed rows are read back from ``status=loaded`` and the
    quarantine (``line_id, path, line_no, line, reason``) from the others.
    """
    classified = L.classify(landed, fmt).where(F.col("status") != L.BLANK)
    classified.write.mode("errorifexists").partitionBy("status").parquet(path)
    stored = spark.read.schema(classified.schema).parquet(path)
    loaded = stored.where(F.col("status") == L.LOADED).select("path", "line_no", *L.typed_names(fmt))
    rejected = stored.where(F.col("status") != L.LOADED).select(
        "line_id", "path", "line_no", "line", F.col("status").alias("reason")
    )
    return loaded, rejected


def _lines_of(spark: SparkSession, tables_dir: str, fmt: L.LineFormat) -> DataFrame:
    """The landed lines of one file kind, spread over all cores if they sit in few partitions."""
    landed = _landed(spark, tables_dir)
    return spread(landed.where(fmt.matches(F.col("path"))))


def _with_quarantine(spark: SparkSession, tables_dir: str, fmt: L.LineFormat) -> DataFrame:
    lines = _lines_of(spark, tables_dir, fmt)
    loaded, _ = split_by_status(spark, lines, fmt, work_path(spark, f"ingest-{fmt.kind}"))
    return loaded


def ingest_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed movies from landed lines; rejects quarantined."""
    return _with_quarantine(spark, tables_dir, L.MOVIES)


def ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings from both landed rating files; rejects quarantined."""
    return _with_quarantine(spark, tables_dir, L.RATINGS)


def ingest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed users from landed lines; rejects quarantined."""
    return _with_quarantine(spark, tables_dir, L.USERS)


def ingest_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed occupations from landed lines; rejects quarantined."""
    return _with_quarantine(spark, tables_dir, L.OCCUPATIONS)


def ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows from landed semicolon-separated lines."""
    return L.ingest_reviews(_landed(spark, tables_dir))


def ingest_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopword entries from the landed list."""
    return L.ingest_stopwords(_landed(spark, tables_dir))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landed lines with reasons, written to a quarantine folder and read back."""
    return stored_table(spark, L.malformed_lines(spread(_landed(spark, tables_dir))), "malformed_lines")


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: blank, loaded and rejected line counts."""
    return L.ingest_audit(spread(_landed(spark, tables_dir)))


def ingest_landed(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Batch ingest of all landed files into typed Parquet tables under ``out_dir``.

    Writes ``movies``, ``ratings``, ``users``, ``occupations``, ``reviews``,
    ``stopwords``, the ``malformed_lines`` quarantine and the ``ingest_audit``;
    fails if any of them exists. Each delimited kind is parsed once into
    ``_parsed/<kind>`` (by status), from which its table and its share of the
    quarantine are read.
    """
    landed = _landed(spark, tables_dir)
    base = out_dir.rstrip("/")
    rejected = []
    for fmt in L.DELIMITED_FORMATS:
        loaded, rejects = split_by_status(spark, landed, fmt, f"{base}/_parsed/{fmt.kind}")
        loaded.write.mode("errorifexists").parquet(f"{base}/{fmt.kind}")
        rejected.append(rejects)
    quarantine = rejected[0]
    for more in rejected[1:]:
        quarantine = quarantine.unionByName(more)
    quarantine.write.mode("errorifexists").parquet(f"{base}/malformed_lines")
    L.ingest_reviews(landed).write.mode("errorifexists").parquet(f"{base}/reviews")
    L.ingest_stopwords(landed).write.mode("errorifexists").parquet(f"{base}/stopwords")
    L.ingest_audit(landed).write.mode("errorifexists").parquet(f"{base}/ingest_audit")


def build_tables_from_files(spark: SparkSession, paths: str | list[str], out_dir: str) -> None:
    """Turn delivered text files into a table folder that every job can read.

    Writes ``landed_lines.parquet`` (every line with its path and line number)
    and ``movies``, ``ratings``, ``users``, ``occupations``, ``reviews`` and
    ``stopwords`` (``<name>.parquet``) under ``out_dir``; files are recognised
    by their names (``movies.txt``, ``ratings_1.txt``, ``ratings_2.txt``,
    ``users.txt``, ``occupation.txt``, ``hotel-review.csv``, ``stopwords.txt``).
    Fails if any output exists.
    """
    base = out_dir.rstrip("/")
    read_landed_files(spark, paths).write.mode("errorifexists").parquet(table_path(base, LANDED_TABLE))
    landed = read_table(spark, base, LANDED_TABLE)
    for name, table in L.analysis_tables(landed).items():
        table.write.mode("errorifexists").parquet(table_path(base, name))


def landed_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count per movie straight from the landed movie and rating lines, with or without a rating time.

    Of several lines for one movie the last by path and line number gives the title.
    """
    landed = spread(_landed(spark, tables_dir))
    latest = F.max_by("title", F.struct("path", "line_no")).alias("title")
    movies = L.ingest_movies(landed).groupBy("movie_id").agg(latest)
    return R.movie_ratings_all(L.parse(landed, L.MOVIE_RATINGS), movies)
