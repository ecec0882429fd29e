"""Formatted text reports over the rating and review analyses.

Every report is a table ``(line_no, line)`` built from an analysis in
:mod:`ratelens.plans.ratings` or :mod:`ratelens.plans.reviews`, and can be
written with :func:`ratelens.sources.reports.write_report`.

Two number styles are used:

* half-up (:func:`format_half_up`): the shortest decimal form rounded half
  up, 3.775 -> 3.78 (the reports without a heading);
* half-even (:func:`format_half_even`): the exact binary value rounded to
  nearest, ties to even, 3.775 -> 3.77 and 3.125 -> 3.12 (the headed reports).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.demographics import AGE_BAND_COLUMNS, AGE_BANDS
from ratelens.functions.numbers import format_half_even, format_half_up
from ratelens.plans import ratings as R
from ratelens.operators.aggregates import count_ids
from ratelens.operators.reuse import materialize
from ratelens.sources.reports import BODY, FOOTER, HEADING, SECTION, assemble

# Report headings, as printed above each headed report.
MOVIE_SUMMARY_HEADING = "--- DANH SÁCH PHIM - ĐÁNH GIÁ TRUNG BÌNH - SỐ LƯỢNG ĐÁNH GIÁ ---"
MOVIE_SUMMARY_BEST_HEADING = "--- PHIM CÓ ĐIỂM TRUNG BÌNH CAO NHAT (>= 5 LUOT DANH GIA) ---"
GENRE_HEADING = "--- DIEM TRUNG BINH THEO THE LOAI ---"
GENDER_HEADING = "--- DIEM TRUNG BINH THEO PHIM VA GIOI TINH ---"
AGE_HEADING = "--- DIEM TRUNG BINH THEO PHIM VA NHOM TUOI ---"
OCCUPATION_HEADING = "--- PHAN TICH DANH GIA THEO OCCUPATION ---"
YEAR_HEADING = "--- PHAN TICH DANH GIA THEO NAM ---"
NO_BEST_MOVIE = "No movie with at least 5 ratings found.\t"


def _fixed(spark: SparkSession, section: int, lines: list[str]) -> DataFrame:
    """Literal lines of one section; ``_pos`` keeps their order."""
    rows = [(section, i, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, f"{SECTION} int, _pos int, line string")


def _body(df: DataFrame, line: Column, *keys: Column, section: int = BODY) -> DataFrame:
    return df.select(
        F.lit(section).alias(SECTION), *[k.alias(f"_k{i}") for i, k in enumerate(keys)], line.alias("line")
    )


def _numbered(sections: list[DataFrame], key_orders: list[Column]) -> DataFrame:
    sections = [s if "_pos" in s.columns else s.withColumn("_pos", F.lit(None).cast("int")) for s in sections]
    return assemble(sections, [F.col("_pos").asc_nulls_first(), *key_orders])


def _str(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def _or(marker: str, formatted: Column) -> Column:
    return F.coalesce(formatted, F.lit(marker))


# ---------------------------------------------------------------- per movie


def movie_average_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every listed or rated movie by id: ``{title}\\tAverage rating: {avg} (Total ratings: {n})``.

    Ends with the best movie (at least 5 ratings, highest mean, lowest id on
    ties, mean above 0), or with an empty line and a 'no movie' line.
    Means print half-up.
    """
    spark = ratings.sparkSession
    summary = materialize(R.movie_ratings_all(ratings, movies))
    body = _body(
        summary,
        F.concat(
            F.col("title"),
            F.lit("\tAverage rating: "),
            format_half_up("avg_rating"),
            F.lit(" (Total ratings: "),
            F.col("n_ratings").cast("string"),
            F.lit(")"),
        ),
        F.col("movie_id"),
    )
    best = R.top_rated_movie_all(summary)
    found = _body(
        best,
        F.concat(
            F.col("title"),
            F.lit("\tis the highest rated movie with an average rating of "),
            format_half_up("avg_rating"),
            F.lit(" among movies with at least 5 ratings."),
        ),
        section=FOOTER,
    )
    none = _fixed(spark, FOOTER, ["", NO_BEST_MOVIE]).where(~best.exists())
    return _numbered([body, found, none], [F.col("_k0").asc()])


def movie_summary_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Heading, then ``MovieID: {id}, Title: {title}, Avg: {avg}, Count: {n}`` per listed and rated movie.

    If some movie has at least 5 ratings, an empty line, a sub-heading and the
    best such movie follow. Means print half-even.
    """
    spark = ratings.sparkSession
    summary = materialize(R.movie_ratings(ratings, movies))
    heading = _fixed(spark, HEADING, [MOVIE_SUMMARY_HEADING])
    body = _body(
        summary,
        F.concat(
            F.lit("MovieID: "),
            F.col("movie_id").cast("string"),
            F.lit(", Title: "),
            _str("title"),
            F.lit(", Avg: "),
            format_half_even("avg_rating"),
            F.lit(", Count: "),
            F.col("n_ratings").cast("string"),
        ),
        F.col("movie_id"),
    )
    best = R.top_rated_movie(summary)
    best_lines = _fixed(spark, FOOTER, ["", MOVIE_SUMMARY_BEST_HEADING]).where(best.exists())
    best_row = _body(
        best,
        F.concat(
            F.lit("Title: "),
            _str("title"),
            F.lit(", ĐIỂM TRUNG BÌNH: "),
            format_half_even("avg_rating"),
            F.lit(", SỐ LƯỢNG ĐÁNH GIÁ: "),
            F.col("n_ratings").cast("string"),
        ),
        section=FOOTER,
    ).withColumn("_pos", F.lit(2))
    return _numbered([heading, body, best_lines, best_row], [F.col("_k0").asc()])


# ---------------------------------------------------------------- per genre


def genre_report_by_name(ratings: DataFrame, movies: DataFrame, min_ratings: int = 1) -> DataFrame:
    """``{genre}\\tAverage rating: {avg} (Total ratings: {n})`` per stripped genre with ``min_ratings``, by name; half-up."""
    stats = R.genre_ratings(ratings, movies, clean=True).where(F.col("n_ratings") >= min_ratings)
    body = _body(
        stats,
        F.concat(
            F.col("genre"),
            F.lit("\tAverage rating: "),
            format_half_up("avg_rating"),
            F.lit(" (Total ratings: "),
            F.col("n_ratings").cast("string"),
            F.lit(")"),
        ),
        F.col("genre"),
    )
    return _numbered([body], [F.col("_k0").asc()])


def genre_report_by_mean(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Heading, then ``Genre: {genre}, AvgRating: {avg}, Count: {n}`` per genre piece as split.

    Ordered by unrounded mean descending, then genre. Means print half-even.
    """
    spark = ratings.sparkSession
    stats = R.genre_ratings(ratings, movies, clean=False)
    heading = _fixed(spark, HEADING, [GENRE_HEADING])
    body = _body(
        stats,
        F.concat(
            F.lit("Genre: "),
            F.col("genre"),
            F.lit(", AvgRating: "),
            format_half_even("avg_rating"),
            F.lit(", Count: "),
            F.col("n_ratings").cast("string"),
        ),
        F.col("avg_rating"),
        F.col("genre"),
    )
    return _numbered([heading, body], [F.col("_k0").desc(), F.col("_k1").asc()])


# ---------------------------------------------------------------- per rater segment


def _gender_line(title: Column, male: Column, female: Column) -> Column:
    return F.concat(title, F.lit("\tMale_Average_Rating: "), male, F.lit(", Female_Average_Rating: "), female)


def gender_report_by_title(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """``{title}\\tMale_Average_Rating: {m}, Female_Average_Rating: {f}`` per title; 0.00 when empty; half-up."""
    stats = R.gender_ratings_by_title(ratings, users, movies)
    line = _gender_line(F.col("title"), format_half_up("male_avg"), format_half_up("female_avg"))
    return _numbered([_body(stats, line, F.col("title"))], [F.col("_k0").asc()])


def gender_report_by_movie(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Heading, then the gender line per movie id; 'N/A' for unlisted movies and empty segments; half-even."""
    spark = ratings.sparkSession
    stats = R.gender_ratings_by_movie(ratings, users, movies)
    line = _gender_line(
        _str("title"), _or("N/A", format_half_even("male_avg")), _or("N/A", format_half_even("female_avg"))
    )
    heading = _fixed(spark, HEADING, [GENDER_HEADING])
    return _numbered([heading, _body(stats, line, F.col("movie_id"))], [F.col("_k0").asc()])


def _age_line(title: Column, fmt) -> Column:
    parts: list[Column] = [title, F.lit("\t[")]
    for i, band in enumerate(AGE_BANDS):
        if i:
            parts.append(F.lit(", "))
        parts += [F.lit(f"{band}: "), _or("NA", fmt(AGE_BAND_COLUMNS[band]))]
    parts.append(F.lit("]"))
    return F.concat(*parts)


def age_report_by_title(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """``{title}\\t[0-18: {a}, 18-35: {b}, 35-50: {c}, 50+: {d}]`` per title; 'NA' when empty; half-up."""
    stats = R.age_ratings_by_title(ratings, users, movies)
    return _numbered([_body(stats, _age_line(F.col("title"), format_half_up), F.col("title"))], [F.col("_k0").asc()])


def age_report_by_movie(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Heading, then the age-band line per movie id; 'N/A' for unlisted movies, 'NA' when empty; half-even."""
    spark = ratings.sparkSession
    stats = R.age_ratings_by_movie(ratings, users, movies)
    heading = _fixed(spark, HEADING, [AGE_HEADING])
    body = _body(stats, _age_line(_str("title"), format_half_even), F.col("movie_id"))
    return _numbered([heading, body], [F.col("_k0").asc()])


# ---------------------------------------------------------------- occupation, year, category


def occupation_report(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Heading, then ``{occupation}\\tAverage_Rating: {avg}, Count: {n}`` by name; half-even."""
    spark = ratings.sparkSession
    stats = R.occupation_ratings(ratings, users, occupations)
    line = F.concat(
        F.col("occupation"),
        F.lit("\tAverage_Rating: "),
        format_half_even("avg_rating"),
        F.lit(", Count: "),
        F.col("n_ratings").cast("string"),
    )
    heading = _fixed(spark, HEADING, [OCCUPATION_HEADING])
    return _numbered([heading, _body(stats, line, F.col("occupation"))], [F.col("_k0").asc()])


def yearly_report(ratings: DataFrame) -> DataFrame:
    """Heading, then ``{year}\\tAverage_Rating: {avg}, Count: {n}`` by year; half-even."""
    spark = ratings.sparkSession
    stats = R.yearly_ratings(ratings)
    line = F.concat(
        F.col("year").cast("string"),
        F.lit("\tAverage_Rating: "),
        format_half_even("avg_rating"),
        F.lit(", Count: "),
        F.col("n_ratings").cast("string"),
    )
    heading = _fixed(spark, HEADING, [YEAR_HEADING])
    return _numbered([heading, _body(stats, line, F.col("year"))], [F.col("_k0").asc()])


def category_report(reviews: DataFrame) -> DataFrame:
    """``{category}\\t{cnt}`` per category, largest first, then category with null first."""
    counts = count_ids(reviews, ["category"])
    line = F.concat(_str("category"), F.lit("\t"), F.col("cnt").cast("string"))
    body = _body(counts, line, F.col("cnt"), F.col("category"))
    return _numbered([body], [F.col("_k0").desc(), F.col("_k1").asc_nulls_first()])
