"""Sources and sinks: landed-line parsing, exact TSV round trips, reports and line numbering."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ratelens.operators.lines import number_rows
from ratelens.sources import landed as L
from ratelens.sources.tsv import read_tsv, write_tsv

LANDED = "line_id bigint, path string, line_no bigint, line string"


def landed(spark, path, lines):
    return spark.createDataFrame([(i, path, i, line) for i, line in enumerate(lines, 1)], LANDED)


def test_rating_lines(spark):
    lines = ["﻿UserID,MovieID,Rating,Timestamp\r", "1, 2, 4.5, 100\r", "   \r", "", "\t3,4,NaN,5 \t\r",
             "5,6,4,5,6\r", "7,8\r", "x9,1,2.0,3\r", " 10,11,3.5,12 \t\r", "12,13,1e1,14\r"]
    df = landed(spark, "in/ratings_1.txt", lines)
    got = {r["line_no"]: (r["user_id"], r["movie_id"], r["rating"], r["ts"]) for r in L.ingest_ratings(df).collect()}
    assert got == {2: (1, 2, 4.5, 100), 9: (10, 11, 3.5, 12), 10: (12, 13, 10.0, 14)}
    reasons = {r["line_no"]: r["reason"] for r in L.malformed_lines(df).collect()}
    assert reasons == {1: "bad_number", 5: "bad_number", 6: "bad_number", 7: "too_few_fields", 8: "bad_number"}
    audit = L.ingest_audit(df).first()
    assert (audit["n_lines"], audit["n_blank"], audit["n_loaded"], audit["n_rejected"]) == (10, 2, 3, 5)


def test_audit_counts_files_of_unknown_kind_as_rejected(spark):
    lines = landed(spark, "b/readme.md", ["hello", " ", "1,2,3.0,4"])
    assert tuple(L.ingest_audit(lines).first()) == ("b/readme.md", 3, 1, 0, 2)


def test_movie_user_and_occupation_lines(spark):
    movies = landed(spark, "b/movies.txt", ["1,Tide, The (1990),Drama| |Drama\r", "2,Solo (2000)\r", "3,X (1),\r"])
    got = {r["movie_id"]: (r["title"], r["genres"]) for r in L.ingest_movies(movies).collect()}
    # A comma in a title cuts it; the rest joins the genre field.
    assert got == {1: ("Tide", ["The (1990),Drama", "Drama"]), 3: ("X (1)", [])}
    users = landed(spark, "b/users.txt", ["1, F , 30, 2, 01234,5\r", "2,M,old,1,1\r"])
    assert [(r["gender"], r["age"], r["zip_code"]) for r in L.ingest_users(users).collect()] == [("F", 30, "01234,5")]
    occupations = landed(spark, "b/occupation.txt", ["7,Tailor, bespoke \r", "8\r"])
    assert [r["occupation"] for r in L.ingest_occupations(occupations).collect()] == ["Tailor, bespoke"]


def test_review_and_stopword_lines_are_never_rejected(spark):
    reviews = landed(spark, "b/hotel-review.csv", ["﻿12;Nice; really;GENERAL;HOTEL\r", " ;;;;\r", "\r", "x1;a"])
    got = sorted((r["line_no"], r["id"], r["comment"], r["category"], r["aspect"], r["sentiment"]) for r in L.ingest_reviews(reviews).collect())
    assert got == [(1, 12, "Nice", " really", "GENERAL", "HOTEL"), (2, None, None, None, None, None), (4, None, "a", None, None, None)]
    stop = landed(spark, "b/stopwords.txt", ["the \r", "of the\r\r", "\r", "﻿A"])
    assert sorted(r["sw"] for r in L.ingest_stopwords(stop).collect()) == ["A", "of the\r", "the "]


def test_tsv_round_trip_is_exact(spark, scratch):
    # Made-up tokens holding tabs, line breaks, backslashes and nulls.
    rows = [(1, "A B", None, "x", "tab\there"), (None, "\\N", "back\\slash\\t", "nl\nline\r", "\\\\"), (3, "", "", "", " ")]
    schema = "id bigint, category string, aspect string, sentiment string, word string"
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = os.path.join(scratch, "tokens")
    write_tsv(df, path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) > 1
    back = read_tsv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    with pytest.raises(Exception):
        write_tsv(df, path)


def test_number_rows_matches_sorting(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5003).alias("k"))
    numbered = number_rows(df.repartition(5), [F.col("k").desc()])
    got = [r["k"] for r in numbered.orderBy("line_no").collect()]
    assert got == sorted(got, reverse=True)
    assert sorted(r["line_no"] for r in numbered.collect()) == list(range(1, 5001))


def test_landed_files_keep_line_numbers_across_splits(spark, scratch):
    from ratelens.sources.text_files import read_landed_files

    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    # Made-up delivered files: CRLF endings, a byte-order mark, blank lines.
    big = "".join(f"{i},{i % 50},{(i % 10) / 2 + 0.5},{1600000000 + i}\r\n" for i in range(1, 4001))
    files = {"ratings_1.txt": big, "movies.txt": "﻿1,Tide (1990),Drama\r\n\r\n2,Solo (2000),Comedy\r\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_landed_files(spark, folder)
        got = {(os.path.basename(r["path"]), r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {
        (name, i): line.lstrip("\ufeff") if i == 1 else line
        for name, text in files.items()
        for i, line in enumerate(text.split("\n")[:-1], 1)
    }
    assert got == expected
    assert L.ingest_ratings(lines).count() == 4000


def test_readers_by_kind(spark, scratch):
    from ratelens.sources.text_files import read_movies, read_occupations, read_ratings, read_stopwords, read_tokens
    from ratelens.sources.tsv import write_tsv

    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    # Made-up delivered files.
    texts = {
        "m.csv": "1, Tide (1990) , Drama|Crime\r\nbad\r\n",
        "r1.csv": "1,1,4.0,10\r\n",
        "r2.csv": "2,1,3.0,11\r\nx,1,3,1\r\n",
        "o.csv": "7,Tailor, bespoke\r\n",
        "s.txt": "the\r\nthe\r\nof the\r\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    def at(*names):
        return [os.path.join(folder, n) for n in names]

    assert [tuple(r) for r in read_movies(spark, at("m.csv")).collect()] == [(1, "Tide (1990)", ["Drama", "Crime"])]
    assert sorted(r["user_id"] for r in read_ratings(spark, at("r1.csv", "r2.csv")).collect()) == [1, 2]
    assert [r["occupation"] for r in read_occupations(spark, at("o.csv")).collect()] == ["Tailor, bespoke"]
    assert sorted(r["sw"] for r in read_stopwords(spark, at("s.txt")).collect()) == ["of the", "the", "the"]
    tokens = spark.createDataFrame([(1, "C", "A", "positive", "w\t1")], "id bigint, category string, aspect string, sentiment string, word string")
    write_tsv(tokens, os.path.join(folder, "tokens"))
    assert [tuple(r) for r in read_tokens(spark, os.path.join(folder, "tokens")).collect()] == [tuple(tokens.first())]


def test_ingest_stores_loaded_and_rejected_lines_in_one_pass(spark, scratch):
    from ratelens.jobs.ingest import split_by_status

    lines = ["1,2,4.5,100\r", "   \r", "7,8\r", "x9,1,2.0,3\r", "3,4,5.0,6"]
    loaded, rejected = split_by_status(spark, landed(spark, "in/ratings_2.txt", lines), L.RATINGS, os.path.join(scratch, "r"))
    assert sorted((r["line_no"], r["user_id"]) for r in loaded.collect()) == [(1, 1), (5, 3)]
    assert sorted((r["line_no"], r["reason"]) for r in rejected.collect()) == [(3, "too_few_fields"), (4, "bad_number")]
    assert loaded.columns == ["path", "line_no", "user_id", "movie_id", "rating", "ts"]


def test_batch_ingest_writes_every_table(spark, data_root, scratch):
    from ratelens.jobs.ingest import ingest_landed

    tables = f"{data_root}/odd"
    out = os.path.join(scratch, "ingested")
    ingest_landed(spark, tables, out)
    landed_lines = spark.read.parquet(f"{tables}/landed_lines.parquet")
    expected = {
        "movies": L.ingest_movies(landed_lines),
        "ratings": L.ingest_ratings(landed_lines),
        "users": L.ingest_users(landed_lines),
        "occupations": L.ingest_occupations(landed_lines),
        "reviews": L.ingest_reviews(landed_lines),
        "stopwords": L.ingest_stopwords(landed_lines),
        "malformed_lines": L.malformed_lines(landed_lines),
        "ingest_audit": L.ingest_audit(landed_lines),
    }
    for name, df in expected.items():
        got = spark.read.parquet(os.path.join(out, name))
        assert got.columns == df.columns, name
        assert sorted(map(repr, got.collect())) == sorted(map(repr, df.collect())), name
    with pytest.raises(Exception):
        ingest_landed(spark, tables, out)


def test_readers_can_fail_on_malformed_lines(spark, scratch):
    from ratelens.sources.text_files import MalformedLineError, read_ratings

    path = os.path.join(scratch, "r.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1,2,3.0,4\n\n5,six,1.0,2\n")
    assert read_ratings(spark, path).count() == 1
    with pytest.raises(MalformedLineError, match=":3: bad_number"):
        read_ratings(spark, path, on_malformed="fail")


def test_ratings_without_a_time_can_be_read(spark, scratch):
    from ratelens.sources.text_files import read_ratings

    path = os.path.join(scratch, "untimed.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1,2,3.0\n1,3,4.0,soon\n1,4,5.0,6\n1,5\n")
    assert [r["movie_id"] for r in read_ratings(spark, path).collect()] == [4]
    assert [(r["movie_id"], r["ts"]) for r in read_ratings(spark, path, min_fields=3).collect()] == [(2, None), (3, None), (4, 6)]
