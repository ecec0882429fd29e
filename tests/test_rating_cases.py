"""Rating analyses on small hand-built tables covering unknown keys, merges, empty segments and ties."""

from __future__ import annotations

import pytest

from ratelens.plans import quality as Q
from ratelens.plans import ratings as R
from ratelens.plans import reports as P

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint, source_file string"
MOVIES = "movie_id bigint, title string, genres string"
USERS = "user_id bigint, gender string, age int, occupation_id bigint, zip_code string"
OCCUPATIONS = "occupation_id bigint, occupation string"


@pytest.fixture()
def tables(spark):
    # Made-up movies, users and ratings for the test.
    movies = spark.createDataFrame(
        [
            (1, " Harbour (1990) ", "Drama| Crime |"),
            (2, "Harbour (1990)", "Drama|Drama"),
            (3, "Unrated (2001)", "Comedy"),
            (4, None, None),
            (5, "Only F (2005)", "drama"),
        ],
        MOVIES,
    )
    users = spark.createDataFrame(
        [
            (10, "M", 18, 1, "00001"),
            (11, " F", 35, 2, "00002"),
            (12, "U", -1, 99, "00003"),
            (13, "F", 51, None, "00004"),
            (14, "M", None, 2, "00005"),
        ],
        USERS,
    )
    occupations = spark.createDataFrame([(1, "Potter"), (2, "Surveyor"), (3, "Surveyor")], OCCUPATIONS)
    ratings = spark.createDataFrame(
        [
            (10, 1, 4.0, 1577836799, "ratings_1.txt"),
            (11, 1, 3.0, 1577836800, "ratings_1.txt"),
            (10, 2, 5.0, 1577836800, "ratings_2.txt"),
            (12, 2, 2.0, None, "ratings_2.txt"),
            (13, 5, 3.5, 0, "ratings_1.txt"),
            (10, 77, 1.0, 10, "ratings_1.txt"),
            (99, 1, 5.0, 10, "ratings_1.txt"),
            (14, 4, None, 10, "ratings_2.txt"),
            (14, 4, 3.0, 10, "ratings_2.txt"),
            (14, 4, 3.0, 10, "ratings_2.txt"),
        ],
        RATINGS,
    )
    return ratings, movies, users, occupations


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_movie_ratings_all_keeps_unrated_and_unknown(tables):
    ratings, movies, _, _ = tables
    got = {r["movie_id"]: (r["title"], r["avg_rating"], r["n_ratings"]) for r in R.movie_ratings_all(ratings, movies).collect()}
    assert got[3] == ("Unrated (2001)", 0.0, 0)
    assert got[77] == ("", 1.0, 1)
    assert got[1] == ("Harbour (1990)", 4.0, 3)
    assert got[4] == ("", 3.0, 2)


def test_movie_ratings_drops_unrated_and_unknown(tables):
    ratings, movies, _, _ = tables
    got = rows(R.movie_ratings(ratings, movies), "movie_id", "title", "n_ratings")
    assert got == [(1, " Harbour (1990) ", 3), (2, "Harbour (1990)", 2), (4, None, 2), (5, "Only F (2005)", 1)]


def test_top_rated_needs_five_ratings_and_breaks_ties_by_id(spark):
    summary = spark.createDataFrame(
        [(7, "a", 4.0, 5), (3, "b", 4.0, 5), (2, "c", 5.0, 4), (1, "d", 3.0, 9)],
        "movie_id bigint, title string, avg_rating double, n_ratings bigint",
    )
    assert [r["movie_id"] for r in R.top_rated_movie(summary).collect()] == [3]
    assert R.top_rated_movie(summary.where("n_ratings < 5")).count() == 0
    zero = spark.createDataFrame([(1, "", 0.0, 6)], summary.schema)
    assert R.top_rated_movie_all(zero).count() == 0


def test_genres_count_every_piece(tables):
    ratings, movies, _, _ = tables
    clean = {r["genre"]: (r["avg_rating"], r["n_ratings"]) for r in R.genre_ratings(ratings, movies).collect()}
    assert clean["Drama"][0] == pytest.approx(((4.0 + 3.0 + 5.0) + 2 * (5.0 + 2.0)) / 7) and clean["Drama"][1] == 7
    assert clean["Crime"][1] == 3 and clean["drama"][1] == 1 and "" not in clean
    raw = {r["genre"]: r["n_ratings"] for r in R.genre_ratings(ratings, movies, clean=False).collect()}
    assert raw[" Crime "] == 3 and raw[""] == 3 and raw["Drama"] == 7


def test_gender_by_title_merges_titles_and_zero_fills(tables):
    ratings, movies, users, _ = tables
    got = {r["title"]: (r["male_avg"], r["female_avg"]) for r in R.gender_ratings_by_title(ratings, users, movies).collect()}
    assert got["Harbour (1990)"] == (4.5, 3.0)
    assert got["Only F (2005)"] == (0.0, 3.5)
    assert got[""] == (3.0, 0.0)
    assert 77 not in got


def test_gender_by_movie_keeps_unknown_movies_and_exact_gender(tables):
    ratings, movies, users, _ = tables
    got = {r["movie_id"]: (r["title"], r["male_avg"], r["female_avg"]) for r in R.gender_ratings_by_movie(ratings, users, movies).collect()}
    assert got[77] == ("N/A", 1.0, None)
    assert got[1] == (" Harbour (1990) ", 4.0, None)
    assert got[2] == ("Harbour (1990)", 5.0, None)
    assert got[4] == (None, 3.0, None)


def test_age_bands_by_title_and_by_movie(tables):
    ratings, movies, users, _ = tables
    by_title = {r["title"]: r for r in R.age_ratings_by_title(ratings, users, movies).collect()}
    h = by_title["Harbour (1990)"]
    assert (h["avg_0_18"], h["avg_18_35"], h["avg_35_50"], h["avg_50_plus"]) == (4.5, 3.0, None, None)
    by_movie = {r["movie_id"]: r for r in R.age_ratings_by_movie(ratings, users, movies).collect()}
    assert by_movie[2]["avg_0_18"] == 3.5
    assert by_movie[5]["avg_50_plus"] == 3.5
    assert by_movie[4]["avg_0_18"] is None and by_movie[4]["title"] is None


def test_occupation_names_merge_and_fall_back(tables):
    ratings, _, users, occupations = tables
    got = {r["occupation"]: (r["avg_rating"], r["n_ratings"]) for r in R.occupation_ratings(ratings, users, occupations).collect()}
    assert got["Potter"] == (pytest.approx(10.0 / 3), 3)
    assert got["Surveyor"] == (3.0, 3)
    assert got["Occupation_99"] == (2.0, 1)
    assert got["Occupation_None"] == (3.5, 1)


def test_yearly_ratings_use_utc_years(tables):
    ratings, _, _, _ = tables
    got = {r["year"]: r["n_ratings"] for r in R.yearly_ratings(ratings).collect()}
    assert got == {2019: 1, 2020: 2, 1970: 5}


def test_quality_checks(spark, tables):
    ratings, movies, users, occupations = tables
    orphans = rows(Q.orphan_ratings(ratings, users, movies), "user_id", "movie_id", "unknown_user", "unknown_movie")
    assert orphans == [(10, 77, False, True), (99, 1, True, False)]
    summary = {r["source_file"]: r for r in Q.rating_quality_summary(ratings).collect()}
    assert summary["ratings_2.txt"]["n_repeats"] == 1 and summary["ratings_2.txt"]["n_null_rating"] == 1
    assert summary["ratings_1.txt"]["n_zero_ts"] == 1
    pairs = rows(Q.repeated_rating_pairs(ratings), "user_id", "movie_id", "n_rows", "n_distinct_ratings")
    assert pairs == [(14, 4, 3, 1)]
    unknown = {r["occupation_id"]: r["n_users"] for r in Q.unknown_occupations(users, occupations).collect()}
    assert unknown == {None: 1, 99: 1}


def test_movie_average_report_footer_when_no_movie_qualifies(tables):
    ratings, movies, _, _ = tables
    lines = [r["line"] for r in P.movie_average_report(ratings, movies).orderBy("line_no").collect()]
    assert lines[0] == "Harbour (1990)\tAverage rating: 4.00 (Total ratings: 3)"
    assert lines[-2:] == ["", "No movie with at least 5 ratings found.\t"]


def test_movie_summary_report_has_best_section(spark):
    ratings = spark.createDataFrame(
        [(u, 1, 5.0, 0, "f") for u in range(4)] + [(u, 2, 4.0, 0, "f") for u in range(5)], RATINGS
    )
    movies = spark.createDataFrame([(1, "Five", "x"), (2, "Four", "x")], MOVIES)
    lines = [r["line"] for r in P.movie_summary_report(ratings, movies).orderBy("line_no").collect()]
    assert lines[0].startswith("--- DANH")
    assert lines[1:3] == ["MovieID: 1, Title: Five, Avg: 5.00, Count: 4", "MovieID: 2, Title: Four, Avg: 4.00, Count: 5"]
    assert lines[3] == "" and lines[5] == "Title: Four, ĐIỂM TRUNG BÌNH: 4.00, SỐ LƯỢNG ĐÁNH GIÁ: 5"


def test_report_rounding_styles(spark):
    ratings = spark.createDataFrame([(u, 1, r, 0, "f") for u, r in enumerate([3.0, 3.0, 3.0, 3.5])], RATINGS)
    movies = spark.createDataFrame([(1, "M", "G")], MOVIES)
    half_up = P.genre_report_by_name(ratings, movies).first()["line"]
    half_even = P.genre_report_by_mean(ratings, movies).orderBy("line_no").collect()[1]["line"]
    assert half_up == "G\tAverage rating: 3.13 (Total ratings: 4)"
    assert half_even == "Genre: G, AvgRating: 3.12, Count: 4"


def test_gender_and_age_reports_mark_empty_segments(tables):
    ratings, movies, users, _ = tables
    by_movie = [r["line"] for r in P.gender_report_by_movie(ratings, users, movies).orderBy("line_no").collect()]
    assert by_movie[1] == " Harbour (1990) \tMale_Average_Rating: 4.00, Female_Average_Rating: N/A"
    age = [r["line"] for r in P.age_report_by_movie(ratings, users, movies).orderBy("line_no").collect()]
    assert age[-1] == "N/A\t[0-18: 1.00, 18-35: NA, 35-50: NA, 50+: NA]"
    by_title = [r["line"] for r in P.gender_report_by_title(ratings, users, movies).orderBy("line_no").collect()]
    assert by_title[0] == "\tMale_Average_Rating: 3.00, Female_Average_Rating: 0.00"


def test_row_level_joins_agree_when_split_by_hot_keys(tables, monkeypatch):
    from ratelens.operators import joins

    ratings, movies, users, occupations = tables
    broadcast = {
        "gender": rows(R.gender_ratings_by_movie(ratings, users, movies), "movie_id", "male_avg"),
        "enriched": rows(R.enriched_ratings(ratings, users, movies, occupations), "user_id", "movie_id", "occupation"),
        "orphans": rows(Q.orphan_ratings(ratings, users, movies), "user_id", "movie_id"),
    }
    monkeypatch.setattr(joins, "DIMENSION_BROADCAST_MAX_ROWS", 0)
    split = {
        "gender": rows(R.gender_ratings_by_movie(ratings, users, movies), "movie_id", "male_avg"),
        "enriched": rows(R.enriched_ratings(ratings, users, movies, occupations), "user_id", "movie_id", "occupation"),
        "orphans": rows(Q.orphan_ratings(ratings, users, movies), "user_id", "movie_id"),
    }
    assert split == broadcast


def test_genre_mean_is_over_ratings_not_movies(spark):
    movies = spark.createDataFrame([(1, "A", "Noir"), (2, "B", "Noir")], MOVIES)
    ratings = spark.createDataFrame(
        [(1, 1, 5.0, 0, "f"), (2, 2, 1.0, 0, "f"), (3, 2, 1.0, 0, "f"), (4, 2, 1.0, 0, "f")], RATINGS
    )
    assert [tuple(r) for r in R.genre_ratings(ratings, movies).collect()] == [("Noir", 2.0, 4)]


def test_genre_report_leaves_out_genres_with_few_ratings(spark):
    from ratelens.plans import reports as P

    ratings = spark.createDataFrame([(1, 4.0), (1, 5.0), (2, 3.0), (2, None)], "movie_id long, rating double")
    movies = spark.createDataFrame([(1, "One", "Drama|War"), (2, "Two", "War|Comedy")], "movie_id long, title string, genres string")
    got = P.genre_report_by_name(ratings, movies, min_ratings=2).orderBy("line_no").collect()
    assert [tuple(r)[:2] for r in got] == [
        (1, "Drama\tAverage rating: 4.50 (Total ratings: 2)"),
        (2, "War\tAverage rating: 4.00 (Total ratings: 3)"),
    ]


def test_equal_means_tie_in_any_order_of_rows(spark):
    """Ratings such as 3.7 have no exact double, so plain sums of them depend on their order and number."""
    from ratelens.plans import ratings as R

    values = {5: [3.7] * 5, 6: [3.7] * 3000, 4: [3.6, 3.8, 3.7] * 7, 9: [3.7 - 0.1, 3.7] * 9, 8: [3.7] * 4}
    movies = spark.createDataFrame([(m, f"M{m}") for m in values], "movie_id bigint, title string")
    ratings = spark.createDataFrame([(m, float(f"{v:.1f}")) for m, vs in values.items() for v in vs], "movie_id bigint, rating double")
    for parts in (1, 3, 8):
        dealt = ratings.repartition(parts)
        assert R.top_rated_movie(R.movie_ratings(dealt, movies)).first().movie_id == 4
        means = {r.movie_id: r.avg_rating for r in R.movie_ratings_all(dealt, movies).collect()}
        assert means[4] == means[5] == means[6] == means[8] == 3.7
    odd = spark.createDataFrame([(1, float("nan")), (2, 1e300), (2, 1.0), (3, 0.1234567890123), (3, 0.0)], ratings.schema)
    means = {r.movie_id: r.avg_rating for r in R.movie_ratings_all(odd, movies).where("n_ratings > 0").collect()}
    assert means[1] != means[1] and means[2] == 5e299 and means[3] == 0.1234567890123 / 2


def test_repeats_are_sought_by_more_tasks_in_more_rows(spark, monkeypatch):
    monkeypatch.setattr(Q, "ROWS_PER_TASK", 10)
    ratings = spark.range(400).selectExpr("id % 390 user_id", "1L movie_id", "4D rating", "5L ts", "'a' source_file")
    summary = Q.rating_quality_summary(ratings)
    assert "source_file" in summary.columns and ", 41)" in summary._jdf.queryExecution().toString()
    assert [(r.n_rows, r.n_repeats) for r in summary.collect()] == [(400, 10)]
