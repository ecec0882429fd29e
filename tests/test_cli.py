"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os

from ratelens.__main__ import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"movie_ratings", "top_category_words", "ingest_ratings", "stream_movie_ratings"} <= set(jobs)
    assert "stored_tokens" not in jobs


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "yearly")
    assert main(["yearly_ratings", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_from_text_files_to_results(spark, scratch):
    from ratelens.jobs import ratings, reviews

    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    # Made-up delivered files in the formats the jobs were written for.
    files = {
        "movies.txt": "1, Tide (1990), Drama|Crime\r\n2,Solo (2000),Comedy\r\n",
        "ratings_1.txt": "UserID,MovieID,Rating,Timestamp\r\n10, 1, 4.0, 1600000000\r\n11,1,5.0,1600000001\r\n",
        "ratings_2.txt": "10,2,3.0,1600000002\r\nbad line\r\n",
        "users.txt": "10, M, 30, 1, 01234\r\n11, F, 40, 2, 05678\r\n",
        "occupation.txt": "1,Potter\r\n2,Tailor, bespoke\r\n",
        "hotel-review.csv": "7;Quiet room, kind staff;COMFORT;ROOMS;positive\r\n8;Noisy room;COMFORT;ROOMS;negative\r\n",
        "stopwords.txt": "kind\r\n",
    }
    for name, text in files.items():
        with open(os.path.join(incoming, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    tables = os.path.join(scratch, "tables")
    assert main(["build-tables", tables, incoming]) == 0
    got = {r["movie_id"]: (r["title"], r["avg_rating"], r["n_ratings"]) for r in ratings.movie_ratings(spark, tables).collect()}
    assert got == {1: ("Tide (1990)", 4.5, 2), 2: ("Solo (2000)", 3.0, 1)}
    assert {r["genre"] for r in ratings.genre_ratings(spark, tables).collect()} == {"Drama", "Crime", "Comedy"}
    assert {r["occupation"] for r in ratings.occupation_ratings(spark, tables).collect()} == {"Potter", "Tailor, bespoke"}
    words = {(r["category"], r["word"], r["freq"]) for r in reviews.top_category_words(spark, tables).collect()}
    assert ("COMFORT", "room", 2) in words and not any(w == "kind" for _, w, _ in words)
    sources = {r["source_file"] for r in spark.read.parquet(os.path.join(tables, "ratings.parquet")).collect()}
    assert sources == {"ratings_1.txt", "ratings_2.txt"}
