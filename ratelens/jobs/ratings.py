"""Rating analysis jobs over a folder holding ratings, movies, users and occupations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.jobs._io import stored_report, stored_table
from ratelens.operators.partitioning import spread
from ratelens.plans import activity as A
from ratelens.plans import movie_history as H
from ratelens.plans import quality as Q
from ratelens.plans import ratings as R
from ratelens.plans import recommendations
from ratelens.plans import reports as P
from ratelens.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def movie_ratings_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count for every listed or rated movie."""
    return R.movie_ratings_all(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count for listed and rated movies."""
    return R.movie_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def top_rated_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best listed movie with at least five ratings."""
    return R.top_rated_movie(movie_ratings(spark, tables_dir))


def top_rated_movie_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best movie over all listed or rated ids, if its mean is above zero."""
    return R.top_rated_movie_all(movie_ratings_all(spark, tables_dir))


def genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count per stripped genre."""
    return R.genre_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"), clean=True)


def genre_ratings_unstripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count per genre piece as split."""
    return R.genre_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"), clean=False)


def daily_rating_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's count and mean as revised by every delivery of ``rating_arrivals``."""
    return A.daily_rating_revisions(_t(spark, tables_dir, "rating_arrivals"))


def rater_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new raters who rate in later months."""
    return A.rater_retention(_t(spark, tables_dir, "ratings"))


def movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie-to-genre bridge table."""
    return R.movie_genres(_t(spark, tables_dir, "movies"))


def genre_yearly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count per genre and UTC year."""
    return R.genre_yearly_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def _rum(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"), _t(spark, tables_dir, "movies")


def gender_ratings_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female means per title."""
    return R.gender_ratings_by_title(*_rum(spark, tables_dir))


def gender_ratings_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female means per movie id."""
    return R.gender_ratings_by_movie(*_rum(spark, tables_dir))


def age_ratings_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-band means per title."""
    return R.age_ratings_by_title(*_rum(spark, tables_dir))


def age_ratings_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-band means per movie id."""
    return R.age_ratings_by_movie(*_rum(spark, tables_dir))


def movie_gender_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count per movie and gender value."""
    return R.movie_gender_stats(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"))


def movie_age_band_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count per movie and age band."""
    return R.movie_age_band_stats(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"))


def occupation_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count per occupation name."""
    return R.occupation_ratings(
        _t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"), _t(spark, tables_dir, "occupations")
    )


def yearly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count per UTC year."""
    return R.yearly_ratings(_t(spark, tables_dir, "ratings"))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with age band and occupation name."""
    return R.user_profiles(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "occupations"))


def enriched_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star-joined ratings, stored as a Parquet table and read back."""
    ratings, users, movies = _rum(spark, tables_dir)
    enriched = R.enriched_ratings(spread(ratings), users, movies, _t(spark, tables_dir, "occupations"))
    return stored_table(spark, enriched, "enriched_ratings")


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of unlisted users or movies, stored as a quarantine table and read back."""
    ratings, users, movies = _rum(spark, tables_dir)
    return stored_table(spark, Q.orphan_ratings(spread(ratings), users, movies), "orphan_ratings")


def rating_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file rating value checks."""
    return Q.rating_quality_summary(_t(spark, tables_dir, "ratings"))


def repeated_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-movie pairs rated more than once."""
    return Q.repeated_rating_pairs(_t(spark, tables_dir, "ratings"))


def unknown_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupation ids held by users but not listed."""
    return Q.unknown_occupations(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "occupations"))


# ---------------------------------------------------------------- reports


def movie_average_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie report with best-movie footer (half-up), written as text."""
    r, _, m = _rum(spark, tables_dir)
    return stored_report(spark, P.movie_average_report(r, m), "movie_average_report")


def movie_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headed per-movie report with best-movie section (half-even), written as text."""
    r, _, m = _rum(spark, tables_dir)
    return stored_report(spark, P.movie_summary_report(r, m), "movie_summary_report")


def genre_report_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-genre report by name (half-up), written as text."""
    r, _, m = _rum(spark, tables_dir)
    return stored_report(spark, P.genre_report_by_name(r, m), "genre_report_by_name")


def genre_report_by_name_top(spark: SparkSession, tables_dir: str, min_ratings: int = 5) -> DataFrame:
    """The per-genre report by name without genres of fewer than ``min_ratings`` ratings, written as text."""
    r, _, m = _rum(spark, tables_dir)
    return stored_report(spark, P.genre_report_by_name(r, m, min_ratings), "genre_report_by_name_top")


def genre_report_by_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headed per-genre report by mean (half-even), written as text."""
    r, _, m = _rum(spark, tables_dir)
    return stored_report(spark, P.genre_report_by_mean(r, m), "genre_report_by_mean")


def gender_report_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-title gender report (half-up), written as text."""
    return stored_report(spark, P.gender_report_by_title(*_rum(spark, tables_dir)), "gender_report_by_title")


def gender_report_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headed per-movie gender report (half-even), written as text."""
    return stored_report(spark, P.gender_report_by_movie(*_rum(spark, tables_dir)), "gender_report_by_movie")


def age_report_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-title age-band report (half-up), written as text."""
    return stored_report(spark, P.age_report_by_title(*_rum(spark, tables_dir)), "age_report_by_title")


def age_report_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headed per-movie age-band report (half-even), written as text."""
    return stored_report(spark, P.age_report_by_movie(*_rum(spark, tables_dir)), "age_report_by_movie")


def occupation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headed per-occupation report (half-even), written as text."""
    report = P.occupation_report(
        _t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"), _t(spark, tables_dir, "occupations")
    )
    return stored_report(spark, report, "occupation_report")


def yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headed per-year report (half-even), written as text."""
    return stored_report(spark, P.yearly_report(_t(spark, tables_dir, "ratings")), "yearly_report")


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten listed movies that each user hasn't rated and would probably rate highest."""
    picks = recommendations.movie_recommendations(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))
    return stored_table(spark, picks, "movie_recommendations")


def ratings_with_prior_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating with its movie's count and mean just before it."""
    return H.ratings_with_prior_mean(_t(spark, tables_dir, "ratings"))


def ratings_in_busy_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings given while their movie was rated far more often than usual."""
    return H.ratings_in_busy_periods(_t(spark, tables_dir, "ratings"))


def movie_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's mean over the last 30 days, for every day with a rating."""
    return H.movie_rating_trend(_t(spark, tables_dir, "ratings"))


def rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count by gender, age band and occupation, with all subtotals."""
    return R.rating_cube(*(_t(spark, tables_dir, t) for t in ("ratings", "users", "occupations")))


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that neighbouring deliveries share or that only one of them holds."""
    return A.delivery_changes(_t(spark, tables_dir, "rating_arrivals"))


def monthly_rater_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated raters per month, from a stored table of daily sketches alone."""
    sketches = stored_table(spark, A.daily_rater_sketches(_t(spark, tables_dir, "ratings")), "daily_rater_sketches")
    return A.monthly_rater_estimates(sketches)
