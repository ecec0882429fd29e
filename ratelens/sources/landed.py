"""Parsing landed text lines into typed tables.

Landed input is a table of raw lines ``(line_id, path, line_no, line)``, one
row per line of each delivered file (see :mod:`ratelens.sources.text_files`
for reading such lines straight from files). Each file kind has a format:
the separator, how many fields a line needs, and how fields become typed
columns. Every line gets a status in one projection:

* ``blank``          - empty or only characters up to U+0020; skipped
* ``too_few_fields`` - fewer fields than the format needs
* ``bad_number``     - a numeric field that does not parse
* ``loaded``         - yields a typed row

The typed tables, the quarantine of rejected lines and the per-file audit are
all filters or aggregates over that status, so each is a single scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.genres import split_genres
from ratelens.functions.numbers import parse_double, parse_int, parse_long
from ratelens.functions.text import drop_bom, drop_trailing_cr, is_blank, strip_low

BLANK, LOADED, TOO_FEW_FIELDS, BAD_NUMBER = "blank", "loaded", "too_few_fields", "bad_number"
UNKNOWN_FILE = "unknown_file"
LANDED_COLUMNS = ("line_id", "path", "line_no", "line")


@dataclass(frozen=True)
class LineFormat:
    """How the lines of one kind of file become typed rows."""

    kind: str
    suffixes: tuple[str, ...]
    separator: str | None  # regex; None for one entry per line
    n_fields: int  # fields split off; the last keeps later separators
    columns: Callable[[list[Column]], dict[str, Column]]
    required: tuple[str, ...] = ()  # typed columns that must parse
    strict: bool = True  # False: no line is ever rejected
    min_fields: int | None = None  # fields a line must have, if fewer than ``n_fields``; the rest are null

    def matches(self, path: Column) -> Column:
        cond = F.lit(False)
        for suffix in self.suffixes:
            cond = cond | path.endswith(suffix)
        return cond


def _movie_columns(f: list[Column]) -> dict[str, Column]:
    return {
        "movie_id": parse_long(strip_low(f[0])),
        "title": strip_low(f[1]),
        "genres": split_genres(strip_low(f[2]), clean=True),
        "_genres_text": strip_low(f[2]),
    }


def _rating_columns(f: list[Column]) -> dict[str, Column]:
    return {
        "user_id": parse_long(strip_low(f[0])),
        "movie_id": parse_long(strip_low(f[1])),
        "rating": parse_double(strip_low(f[2])),
        "ts": parse_long(strip_low(f[3])),
    }


def _user_columns(f: list[Column]) -> dict[str, Column]:
    return {
        "user_id": parse_long(strip_low(f[0])),
        "gender": strip_low(f[1]),
        "age": parse_int(strip_low(f[2])),
        "occupation_id": parse_long(strip_low(f[3])),
        "zip_code": strip_low(f[4]),
    }


def _occupation_columns(f: list[Column]) -> dict[str, Column]:
    return {"occupation_id": parse_long(strip_low(f[0])), "occupation": strip_low(f[1])}


def _review_columns(f: list[Column]) -> dict[str, Column]:
    def field(i: int) -> Column:
        return F.nullif(f[i], F.lit(""))

    return {
        "id": parse_long(field(0)),
        "comment": field(1),
        "category": field(2),
        "aspect": field(3),
        "sentiment": field(4),
    }


def _stopword_columns(f: list[Column]) -> dict[str, Column]:
    return {"sw": f[0]}


MOVIES = LineFormat("movies", ("movies.txt",), ",", 3, _movie_columns, ("movie_id",))
RATINGS = LineFormat(
    "ratings", ("ratings_1.txt", "ratings_2.txt"), ",", 4, _rating_columns, ("user_id", "movie_id", "rating", "ts")
)
# For means per movie: the user and the time don't matter and may be missing or malformed.
MOVIE_RATINGS = replace(RATINGS, required=("movie_id", "rating"), min_fields=3)
USERS = LineFormat("users", ("users.txt",), ",", 5, _user_columns, ("user_id", "age", "occupation_id"))
OCCUPATIONS = LineFormat("occupations", ("occupation.txt",), ",", 2, _occupation_columns, ("occupation_id",))
REVIEWS = LineFormat("reviews", ("hotel-review.csv",), ";", 5, _review_columns, strict=False)
STOPWORDS = LineFormat("stopwords", ("stopwords.txt",), None, 1, _stopword_columns, strict=False)

DELIMITED_FORMATS = (MOVIES, RATINGS, USERS, OCCUPATIONS)
ALL_FORMATS = DELIMITED_FORMATS + (REVIEWS, STOPWORDS)


def _text(fmt: LineFormat, line: Column) -> Column:
    text = drop_bom(line)
    return text if fmt.strict else drop_trailing_cr(text)


def _parts(fmt: LineFormat, text: Column) -> Column:
    if fmt.separator is None:
        return F.array(text)
    if fmt.strict:
        return F.split(text, fmt.separator, fmt.n_fields)
    return F.split(text, fmt.separator)


def _fields(fmt: LineFormat, parts: Column) -> list[Column]:
    return [F.get(parts, i) for i in range(fmt.n_fields)]


def _status(fmt: LineFormat, text: Column, parts: Column, typed: dict[str, Column]) -> Column:
    if not fmt.strict:
        return F.when(text == F.lit(""), BLANK).otherwise(LOADED)
    bad = F.lit(False)
    for name in fmt.required:
        bad = bad | typed[name].isNull()
    return (
        F.when(is_blank(text), BLANK)
        .when(F.size(parts) < (fmt.min_fields or fmt.n_fields), TOO_FEW_FIELDS)
        .when(bad, BAD_NUMBER)
        .otherwise(LOADED)
    )


def _after_parse(status: Column) -> Column:
    """The status as a one-element ``explode``, so filters on it stay after the parse.

    A filter on a plain column would be pushed below the projections that
    parse the line, with every parsed field written out again inside the
    filter; the line would then be split and parsed several times over. The
    optimizer does not push a filter on a generator's output below the
    generator, so the line is parsed once and then filtered.
    """
    return F.explode(F.array(status))


def typed_names(fmt: LineFormat) -> list[str]:
    """The typed columns a format yields (helper columns starting with ``_`` excluded)."""
    return [n for n in fmt.columns(_fields(fmt, F.array())) if not n.startswith("_")]


def _staged(lines: DataFrame, fmt: LineFormat, prefix: str = "", guard: Column | None = None) -> DataFrame:
    """Add ``{prefix}status`` and the typed columns, computing the text and split once.

    Each step is its own projection over named columns, so the cleaned text
    and the field split are evaluated once per line rather than once per use.
    Lines failing ``guard`` are not parsed (their columns are null).
    """
    text, parts = f"{prefix}_text", f"{prefix}_parts"
    cleaned = _text(fmt, F.col("line"))
    if guard is not None:
        cleaned = F.when(guard, cleaned)
    staged = lines.withColumn(text, cleaned).withColumn(parts, _parts(fmt, F.col(text)))
    typed = fmt.columns(_fields(fmt, F.col(parts)))
    names = {n: f"{prefix}{n}" for n in typed}
    staged = staged.select("*", *[c.alias(names[n]) for n, c in typed.items()])
    status = _status(fmt, F.col(text), F.col(parts), {n: F.col(names[n]) for n in typed})
    return staged.select("*", _after_parse(status).alias(f"{prefix}status")).drop(text, parts)


def classify(landed: DataFrame, fmt: LineFormat, match_path: bool = True) -> DataFrame:
    """Lines of ``fmt``'s files with their ``status`` and typed columns.

    With ``match_path`` only lines of files whose name fits the format are
    taken; otherwise every line is parsed with ``fmt``.
    """
    lines = landed.where(fmt.matches(F.col("path"))) if match_path else landed
    return _staged(lines.select(*LANDED_COLUMNS), fmt)


def parse(landed: DataFrame, fmt: LineFormat, match_path: bool = True) -> DataFrame:
    """The typed rows of ``fmt``: one per loaded line, keyed by ``(path, line_no)``."""
    loaded = classify(landed, fmt, match_path).where(F.col("status") == LOADED)
    return loaded.select("path", "line_no", *typed_names(fmt))


def ingest_movies(landed: DataFrame) -> DataFrame:
    """Typed movies: ``path, line_no, movie_id, title, genres``."""
    return parse(landed, MOVIES)


def ingest_ratings(landed: DataFrame) -> DataFrame:
    """Typed ratings from both rating files: ``path, line_no, user_id, movie_id, rating, ts``."""
    return parse(landed, RATINGS)


def ingest_users(landed: DataFrame) -> DataFrame:
    """Typed users: ``path, line_no, user_id, gender, age, occupation_id, zip_code``."""
    return parse(landed, USERS)


def ingest_occupations(landed: DataFrame) -> DataFrame:
    """Typed occupations: ``path, line_no, occupation_id, occupation``."""
    return parse(landed, OCCUPATIONS)


def ingest_reviews(landed: DataFrame) -> DataFrame:
    """Review rows: ``path, line_no, id, comment, category, aspect, sentiment``; never rejects a line."""
    return parse(landed, REVIEWS)


def ingest_stopwords(landed: DataFrame) -> DataFrame:
    """Stopword entries exactly as listed: ``path, line_no, sw``."""
    return parse(landed, STOPWORDS)


def line_status(
    landed: DataFrame, formats: tuple[LineFormat, ...] = ALL_FORMATS, unknown_files: bool = False
) -> DataFrame:
    """Every landed line of a known file kind with its ``status``, in one scan.

    Each line is parsed only under the format its path names. Lines of files
    that match no format are left out, or with ``unknown_files`` kept as
    ``blank`` or ``unknown_file``.
    """
    kind = None
    for fmt in formats:
        cond = fmt.matches(F.col("path"))
        kind = F.when(cond, fmt.kind) if kind is None else kind.when(cond, fmt.kind)
    lines = landed.select(*LANDED_COLUMNS, kind.alias("_kind"))
    if not unknown_files:
        lines = lines.where(F.col("_kind").isNotNull())
    status = None
    for i, fmt in enumerate(formats):
        prefix = f"_f{i}"
        cond = F.col("_kind") == fmt.kind
        lines = _staged(lines, fmt, prefix, guard=cond)
        lines = lines.drop(*[f"{prefix}{n}" for n in fmt.columns(_fields(fmt, F.array()))])
        branch = F.col(f"{prefix}status")
        status = F.when(cond, branch) if status is None else status.when(cond, branch)
    unknown = F.when(is_blank(drop_bom(F.col("line"))), BLANK).otherwise(UNKNOWN_FILE)
    return lines.select(*LANDED_COLUMNS, F.when(F.col("_kind").isNull(), unknown).otherwise(status).alias("status"))


def malformed_lines(landed: DataFrame) -> DataFrame:
    """Rejected movie, rating, user and occupation lines with the reason.

    Columns: ``line_id, path, line_no, line, reason`` where reason is
    ``too_few_fields`` or ``bad_number``. Blank lines are not rejects.
    """
    return (
        line_status(landed, DELIMITED_FORMATS)
        .where(F.col("status").isin(TOO_FEW_FIELDS, BAD_NUMBER))
        .select("line_id", "path", "line_no", "line", F.col("status").alias("reason"))
    )


def ingest_audit(landed: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines skipped, lines loaded and lines rejected.

    No reader takes the lines of a file of unknown kind, so they count as rejected.
    """
    status = F.col("status")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return line_status(landed, unknown_files=True).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(status == BLANK).alias("n_blank"),
        n(status == LOADED).alias("n_loaded"),
        n(status.isin(TOO_FEW_FIELDS, BAD_NUMBER, UNKNOWN_FILE)).alias("n_rejected"),
    )


def analysis_tables(landed: DataFrame) -> dict[str, DataFrame]:
    """The six tables the analyses read, built from landed lines.

    ``movies`` keeps the stripped genre field as text (the analyses split it),
    ``ratings`` carries the name of the rating file it came from as
    ``source_file``; malformed and blank lines are left out.
    """
    movies = classify(landed, MOVIES).where(F.col("status") == LOADED)
    ratings = parse(landed, RATINGS)
    file_name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return {
        "movies": movies.select("movie_id", "title", F.col("_genres_text").alias("genres")),
        "ratings": ratings.select("user_id", "movie_id", "rating", "ts", file_name.alias("source_file")),
        "users": parse(landed, USERS).drop("path", "line_no"),
        "occupations": parse(landed, OCCUPATIONS).drop("path", "line_no"),
        "reviews": parse(landed, REVIEWS).drop("path", "line_no"),
        "stopwords": parse(landed, STOPWORDS).drop("path", "line_no"),
    }
