"""Rating analyses: per movie, genre, rater gender, age band, occupation and year.

Inputs are the typed tables ``ratings(user_id, movie_id, rating, ts,
source_file)``, ``movies(movie_id, title, genres)`` with the raw pipe-separated
genre field, ``users(user_id, gender, age, occupation_id, zip_code)`` and
``occupations(occupation_id, occupation)``.

Common rules: a null rating never counts toward a mean or a count; other
values count as given (unchecked, repeats included). Means are unrounded
doubles; rounding happens only in reports.

Plan shape: ratings are first reduced to (sum, count) per movie, per user or
per (movie, segment) with partial aggregation, and only those totals are
joined to dimensions. A hot movie or a hot user is therefore collapsed on the
map side before any shuffle, and the joins see one row per key. Where a
rating needs an attribute of its rater (gender, age band), ratings are joined
to a narrow per-user projection through :func:`rater_attribute`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.demographics import (
    AGE_BAND_COLUMNS,
    AGE_BANDS,
    FEMALE,
    MALE,
    age_band,
    occupation_name,
    stripped_gender,
)
from ratelens.functions.genres import split_genres
from ratelens.functions.text import strip_low
from ratelens.functions.time import utc_year
from ratelens.operators.aggregates import (
    counted,
    exact_mean,
    exact_totals,
    mean,
    merge_exact_totals,
    merge_totals,
    rating_totals,
    segment_totals,
)
from ratelens.operators import joins
from ratelens.operators.joins import bounded_broadcast
from ratelens.operators.ranking import best_row

SUM, N = "rating_sum", "n_ratings"
MIN_RATINGS = 5
UNKNOWN_TITLE = "N/A"


# ---------------------------------------------------------------- helpers


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Totals of counted ratings per movie_id, with exact sums so that movies are ranked alike on every run."""
    return exact_totals(ratings, ["movie_id"])


def _listed_titles(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "title", F.lit(True).alias("_listed"))


def _title_or_unknown() -> Column:
    """movies.title as stored, or 'N/A' when the id was not listed."""
    return F.when(F.col("_listed").isNull(), F.lit(UNKNOWN_TITLE)).otherwise(F.col("title"))


def _clean_title(c: str = "title") -> Column:
    """Title without surrounding white space, null becoming empty."""
    return F.coalesce(strip_low(F.col(c)), F.lit(""))


def rater_attribute(ratings: DataFrame, users: DataFrame, attribute: Column, name: str) -> DataFrame:
    """Counted ratings of listed users with one derived attribute of the rater.

    The attribute is derived on the user side before the join, so the join
    carries only ``(user_id, name)`` per user; a prolific user cannot
    overload one task (see :func:`ratelens.operators.joins.dimension_join`).
    Ratings of unlisted users drop.
    """
    raters = users.select("user_id", attribute.alias(name))
    return joins.dimension_join(counted(ratings).select("user_id", "movie_id", "rating"), raters, "user_id")


def _segment_means(totals: DataFrame, names: list[str], zero_when_empty: bool) -> list[Column]:
    cols = []
    for i, name in enumerate(names):
        m = mean(F.col(f"sum_{i}"), F.col(f"n_{i}"))
        cols.append((F.coalesce(m, F.lit(0.0)) if zero_when_empty else m).alias(name))
    return cols


def _merge_segments_by_title(seg: DataFrame, movies: DataFrame, n_segments: int) -> DataFrame:
    """Join per-movie segment totals to listed movies and merge them per cleaned title."""
    titled = seg.join(movies.select("movie_id", _clean_title().alias("title")), "movie_id")
    aggs = []
    for i in range(n_segments):
        aggs += [F.sum(f"sum_{i}").alias(f"sum_{i}"), F.sum(f"n_{i}").alias(f"n_{i}")]
    return titled.groupBy("title").agg(*aggs)


# ---------------------------------------------------------------- per movie


def movie_ratings_all(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count for every movie id listed or rated.

    Unrated movies get 0.0 and 0; ids missing from ``movies`` (and null titles)
    get an empty title. Titles are stripped of surrounding white space.
    Columns: ``movie_id, title, avg_rating, n_ratings``.
    """
    joined = movie_totals(ratings).join(movies.select("movie_id", "title"), "movie_id", "full")
    return joined.select(
        "movie_id",
        _clean_title().alias("title"),
        F.coalesce(exact_mean(), F.lit(0.0)).alias("avg_rating"),
        F.coalesce(F.col(N), F.lit(0)).cast("bigint").alias("n_ratings"),
    )


def movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count for movies both listed and rated; title as stored.

    Columns: ``movie_id, title, avg_rating, n_ratings``.
    """
    joined = movie_totals(ratings).join(movies.select("movie_id", "title"), "movie_id")
    return joined.select("movie_id", "title", exact_mean().alias("avg_rating"), F.col(N).alias("n_ratings"))


def top_rated_movie(summary: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """The movie with the highest unrounded mean among those with ``n_ratings >= min_ratings``.

    Ties go to the lowest movie_id. One row, or none if nothing qualifies.
    ``summary`` is :func:`movie_ratings` or :func:`movie_ratings_all`.
    """
    return best_row(summary.where(F.col("n_ratings") >= min_ratings), [F.desc("avg_rating"), F.asc("movie_id")])


def top_rated_movie_all(summary: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """:func:`top_rated_movie` over all listed or rated movies, kept only if its mean is above 0."""
    return top_rated_movie(summary, min_ratings).where(F.col("avg_rating") > 0)


# ---------------------------------------------------------------- per genre


def genre_ratings(ratings: DataFrame, movies: DataFrame, clean: bool = True) -> DataFrame:
    """Mean and count per genre; every rating counts fully toward each genre piece of its movie.

    With ``clean`` pieces are stripped and empty ones skipped; otherwise every
    piece is kept as split. A repeated piece counts twice. Ratings of unlisted
    movies drop. Per-movie totals are exploded, so the explode grows with the
    number of movies, not ratings. Columns: ``genre, avg_rating, n_ratings``.
    """
    genres = movies.select("movie_id", F.explode(split_genres("genres", clean)).alias("genre"))
    per_genre = merge_exact_totals(movie_totals(ratings).join(genres, "movie_id"), ["genre"])
    return per_genre.select("genre", exact_mean().alias("avg_rating"), F.col(N).alias("n_ratings"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Bridge table: one row per stripped, non-empty genre piece with its 1-based rank.

    Columns: ``movie_id, piece_no, genre``.
    """
    return movies.select("movie_id", F.posexplode(split_genres("genres", True)).alias("pos", "genre")).select(
        "movie_id", (F.col("pos") + 1).cast("int").alias("piece_no"), "genre"
    )


def genre_yearly_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per (genre, UTC year); rows without ts or of unlisted movies drop.

    Columns: ``genre, year, avg_rating, n_ratings``.
    """
    totals = rating_totals(ratings.where(utc_year("ts").isNotNull()), ["movie_id", utc_year("ts").alias("year")])
    genres = movies.select("movie_id", F.explode(split_genres("genres", True)).alias("genre"))
    merged = merge_totals(totals.join(genres, "movie_id"), ["genre", "year"])
    return merged.select("genre", "year", mean(SUM, N).alias("avg_rating"), F.col(N).alias("n_ratings"))


# ---------------------------------------------------------------- per rater segment


def gender_ratings_by_title(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Male and female mean per stripped title; equal titles merge; empty segments are 0.0.

    Ratings of unlisted users or movies drop. Gender is stripped and
    case-sensitive; other values count in neither mean but keep the title's row.
    Columns: ``title, male_avg, female_avg``.
    """
    rated = rater_attribute(ratings, users, stripped_gender("gender"), "gender")
    seg = segment_totals(rated, ["movie_id"], "gender", [MALE, FEMALE])
    merged = _merge_segments_by_title(seg, movies, 2)
    return merged.select("title", *_segment_means(merged, ["male_avg", "female_avg"], zero_when_empty=True))


def gender_ratings_by_movie(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Male and female mean per movie id; unlisted movies titled 'N/A'; empty segments null.

    Gender must equal 'M' or 'F' exactly. Ratings of unlisted users drop.
    Columns: ``movie_id, title, male_avg, female_avg``.
    """
    rated = rater_attribute(ratings, users, F.col("gender"), "gender")
    seg = segment_totals(rated, ["movie_id"], "gender", [MALE, FEMALE])
    titled = seg.join(_listed_titles(movies), "movie_id", "left")
    return titled.select(
        "movie_id", _title_or_unknown().alias("title"), *_segment_means(titled, ["male_avg", "female_avg"], False)
    )


def age_ratings_by_title(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean per stripped title and age band; negative ages in no band; empty bands null.

    Ratings of unlisted users or movies drop; a title keeps its row even if no
    rating falls in a band. Columns: ``title, avg_0_18, avg_18_35, avg_35_50, avg_50_plus``.
    """
    rated = rater_attribute(ratings, users, age_band("age", negative_in_youngest=False), "band")
    seg = segment_totals(rated, ["movie_id"], "band", AGE_BANDS)
    merged = _merge_segments_by_title(seg, movies, len(AGE_BANDS))
    names = [AGE_BAND_COLUMNS[b] for b in AGE_BANDS]
    return merged.select("title", *_segment_means(merged, names, zero_when_empty=False))


def age_ratings_by_movie(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean per movie id and age band; negative ages count as '0-18'; unlisted movies 'N/A'.

    Columns: ``movie_id, title, avg_0_18, avg_18_35, avg_35_50, avg_50_plus``.
    """
    rated = rater_attribute(ratings, users, age_band("age", negative_in_youngest=True), "band")
    seg = segment_totals(rated, ["movie_id"], "band", AGE_BANDS)
    titled = seg.join(_listed_titles(movies), "movie_id", "left")
    names = [AGE_BAND_COLUMNS[b] for b in AGE_BANDS]
    return titled.select("movie_id", _title_or_unknown().alias("title"), *_segment_means(titled, names, False))


def movie_gender_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Mean and count per (movie_id, gender as stored), long form; unlisted users drop.

    Columns: ``movie_id, gender, avg_rating, n_ratings``.
    """
    rated = rater_attribute(ratings, users, F.col("gender"), "gender")
    totals = rating_totals(rated, ["movie_id", "gender"])
    return totals.select("movie_id", "gender", mean(SUM, N).alias("avg_rating"), F.col(N).alias("n_ratings"))


def movie_age_band_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Mean and count per (movie_id, age band), negative ages in '0-18'; null ages drop.

    Columns: ``movie_id, age_band, avg_rating, n_ratings``.
    """
    aged = users.where(F.col("age").isNotNull())
    rated = rater_attribute(ratings, aged, age_band("age", negative_in_youngest=True), "age_band")
    totals = rating_totals(rated, ["movie_id", "age_band"])
    return totals.select("movie_id", "age_band", mean(SUM, N).alias("avg_rating"), F.col(N).alias("n_ratings"))


# ---------------------------------------------------------------- occupation and year


def occupation_ratings(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Mean and count per occupation name of the rater; ids sharing a name merge.

    An id without a name becomes 'Occupation_<id>', a null id 'Occupation_None'.
    Ratings are reduced per user first, so a prolific user is one row in the join.
    Columns: ``occupation, avg_rating, n_ratings``.
    """
    per_user = rating_totals(ratings, ["user_id"])
    per_occupation = merge_totals(per_user.join(users.select("user_id", "occupation_id"), "user_id"), ["occupation_id"])
    named = per_occupation.join(bounded_broadcast(occupations.select("occupation_id", "occupation")), "occupation_id", "left")
    merged = merge_totals(
        named.select(occupation_name("occupation", "occupation_id", "None").alias("occupation"), SUM, N), ["occupation"]
    )
    return merged.select("occupation", mean(SUM, N).alias("avg_rating"), F.col(N).alias("n_ratings"))


def rating_cube(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Mean and count by the rater's gender, age band and occupation, with all subtotals and the grand total.

    ``by_gender``, ``by_age_band`` and ``by_occupation`` tell which of the three a row is broken down by, so a missing gender differs from a
    subtotal over all genders. Only the totals of the full breakdown are summed up again for the others.
    Columns: the three flags, ``gender, age_band, occupation, avg_rating, n_ratings``.
    """
    names = bounded_broadcast(occupations.select("occupation_id", "occupation"))
    raters = users.select("user_id", "gender", age_band("age").alias("age_band"), "occupation_id").join(names, "occupation_id", "left")
    raters = raters.withColumn("occupation", occupation_name("occupation", "occupation_id", "None")).drop("occupation_id")
    parts = ["gender", "age_band", "occupation"]
    finest = merge_totals(rating_totals(ratings, ["user_id"]).join(raters, "user_id"), parts)
    flags = [(F.grouping(p) == 0).alias(f"by_{p}") for p in parts]
    cube = finest.cube(*parts).agg(*flags, F.sum(SUM).alias("_sum"), F.sum(N).alias("_n"))
    # Without any rating there is nothing to sum up, not even a grand total.
    cube = cube.where(F.col("_n") > 0)
    return cube.select(*[f"by_{p}" for p in parts], *parts, mean("_sum", "_n").alias("avg_rating"), F.col("_n").alias(N))


def yearly_ratings(ratings: DataFrame) -> DataFrame:
    """Mean and count per UTC calendar year of ``ts``; rows without ts drop.

    Columns: ``year, avg_rating, n_ratings``.
    """
    totals = rating_totals(ratings.where(utc_year("ts").isNotNull()), [utc_year("ts").alias("year")])
    return totals.select("year", mean(SUM, N).alias("avg_rating"), F.col(N).alias("n_ratings"))


# ---------------------------------------------------------------- resolved tables


def user_profiles(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """One row per user with age band (negative ages in '0-18') and occupation name.

    An occupation id without a name becomes 'Occupation_<id>'; a null id stays null.
    Columns: ``user_id, gender, age_band, occupation``.
    """
    names = bounded_broadcast(occupations.select("occupation_id", "occupation"))
    joined = users.select("user_id", "gender", "age", "occupation_id").join(names, "occupation_id", "left")
    return joined.select(
        "user_id",
        "gender",
        age_band("age", negative_in_youngest=True).alias("age_band"),
        occupation_name("occupation", "occupation_id", None).alias("occupation"),
    )


def enriched_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame, occupations: DataFrame) -> DataFrame:
    """Every rating of a listed user and a listed movie, with title and rater profile.

    Null ratings and repeats are kept. Profiles are resolved per user before
    the join; both joins are row-level and guard against hot users and movies. Columns: ``user_id, movie_id, rating, ts, title, gender, age_band, occupation``.
    """
    profiles = user_profiles(users, occupations)
    rows = ratings.select("user_id", "movie_id", "rating", "ts")
    with_rater = joins.dimension_join(rows, profiles, "user_id")
    joined = joins.dimension_join(with_rater, movies.select("movie_id", "title"), "movie_id", keys_from=rows)
    return joined.select("user_id", "movie_id", "rating", "ts", "title", "gender", "age_band", "occupation")
