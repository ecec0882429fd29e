"""Reading delivered text files as landed lines ``(line_id, path, line_no, line)``.

Files are read by Spark's text source, split across tasks like any large
input. Only the LF ends a line, so a trailing CR stays in the line for the
parsers to see; the reader drops a byte-order mark at the start of a file. A line's number inside its file is recovered without reading
the file in one task: every row knows its file and the start offset of the
file block it was read from, and ``monotonically_increasing_id`` numbers the
rows of a task consecutively. A small table with one row per (file, block)
gives each block's line count and first id; a running sum over the blocks of
each file, in offset order, gives the number of lines before the block.

The input files must not change while the job runs, since the per-block
counts and the rows come from two scans of the same files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ratelens.sources import landed as L
from ratelens.sources.tsv import read_tsv

TOKEN_SCHEMA = StructType(
    [StructField("id", LongType())] + [StructField(c, StringType()) for c in ("category", "aspect", "sentiment", "word")]
)


def read_landed_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of the given files (or folders) with its path and 1-based line number."""
    raw = (
        spark.read.option("lineSep", "\n")
        .text(list(paths) if not isinstance(paths, str) else paths)
        .select(
            F.input_file_name().alias("path"),
            F.input_file_block_start().alias("_block"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["path", "_block"])
    line_no = F.col("_before") + (F.col("line_id") - F.col("_first")) + F.lit(1)
    return numbered.select("line_id", "path", line_no.alias("line_no"), "line")


class MalformedLineError(ValueError):
    """Raised by a reader in ``fail`` mode when a line does not parse."""


def _read_kind(spark: SparkSession, paths: str | Sequence[str], fmt: L.LineFormat, on_malformed: str) -> DataFrame:
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    lines = read_landed_files(spark, paths)
    if on_malformed == "fail" and fmt.strict:
        bad = L.classify(lines, fmt, match_path=False).where(F.col("status").isin(L.TOO_FEW_FIELDS, L.BAD_NUMBER))
        first = bad.select("path", "line_no", "status").limit(1).collect()
        if first:
            path, line_no, status = first[0]
            raise MalformedLineError(f"{path}:{line_no}: {status}")
    return L.parse(lines, fmt, match_path=False).drop("path", "line_no")


def read_movies(spark: SparkSession, paths: str | Sequence[str], on_malformed: str = "drop") -> DataFrame:
    """Movie files (``id,title,genres``) as ``movie_id, title, genres``.

    Malformed lines are skipped (``on_malformed='drop'``) or raise
    :class:`MalformedLineError` (``'fail'``); the same holds for every reader.
    """
    return _read_kind(spark, paths, L.MOVIES, on_malformed)


def read_ratings(
    spark: SparkSession, paths: str | Sequence[str], on_malformed: str = "drop", min_fields: int = 4
) -> DataFrame:
    """One or more rating files (``user,movie,rating,ts``) as one table; malformed lines skipped.

    With ``min_fields=3`` a line needs no time: ``ts`` is null where it is missing or no integer.
    """
    if min_fields not in (3, 4):
        raise ValueError("min_fields must be 3 or 4")
    fmt = L.RATINGS if min_fields == 4 else replace(L.RATINGS, min_fields=3, required=("user_id", "movie_id", "rating"))
    return _read_kind(spark, paths, fmt, on_malformed)


def read_users(spark: SparkSession, paths: str | Sequence[str], on_malformed: str = "drop") -> DataFrame:
    """User files (``id,gender,age,occupation,zip``) as typed users; malformed lines skipped."""
    return _read_kind(spark, paths, L.USERS, on_malformed)


def read_occupations(spark: SparkSession, paths: str | Sequence[str], on_malformed: str = "drop") -> DataFrame:
    """Occupation files (``id,name``; names may hold commas) as typed occupations."""
    return _read_kind(spark, paths, L.OCCUPATIONS, on_malformed)


def read_reviews(spark: SparkSession, paths: str | Sequence[str], on_malformed: str = "drop") -> DataFrame:
    """Semicolon-separated review files as ``id, comment, category, aspect, sentiment``."""
    return _read_kind(spark, paths, L.REVIEWS, on_malformed)


def read_stopwords(spark: SparkSession, paths: str | Sequence[str], on_malformed: str = "drop") -> DataFrame:
    """Stopword files, one entry per line, repeats and phrases kept."""
    return _read_kind(spark, paths, L.STOPWORDS, on_malformed)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """A token table stored by :func:`ratelens.sources.tsv.write_tsv`, every part file of the folder."""
    return read_tsv(spark, path, TOKEN_SCHEMA)
