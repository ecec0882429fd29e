"""Streaming jobs: late rows behind the watermark are dropped, restarts repeat nothing."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from ratelens.streaming import jobs as S

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint, source_file string"
DAY = 86400


RATING_ARROW = pa.schema(
    [("user_id", pa.int64()), ("movie_id", pa.int64()), ("rating", pa.float64()), ("ts", pa.int64()), ("source_file", pa.string())]
)
LINE_ARROW = pa.schema([("line_id", pa.int64()), ("path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def _deliver(folder, name, rows, schema):
    """Drop one Parquet file into a landing folder, as an upstream system would."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _drop_file(spark, folder, name, rows):
    _deliver(folder, name, rows, RATING_ARROW)


def test_late_rows_behind_the_watermark_are_dropped(spark, scratch):
    landing = os.path.join(scratch, "landing")
    schema = spark.createDataFrame([], RATINGS).schema
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    def run():
        stream = S.file_stream(spark, landing, "*.parquet", schema)
        S.run_until_drained(S.late_rating_windows(stream, out, checkpoint, delay="1 day"))

    # Made-up ratings arriving in two deliveries.
    _drop_file(spark, landing, "a", [(1, 7, 4.0, 10 * DAY + 5, "f"), (2, 7, 2.0, 10 * DAY + 9, "f"), (3, 7, 5.0, 20 * DAY, "f")])
    run()
    _drop_file(spark, landing, "b", [(4, 7, 1.0, 10 * DAY + 7, "f"), (5, 7, 3.0, 30 * DAY, "f")])
    run()
    run()
    got = {(r["window_start"].timestamp() // DAY, r["n_ratings"], r["avg_rating"]) for r in spark.read.parquet(out).collect()}
    assert got == {(10, 2, 3.0), (20, 1, 5.0)}
    still_open = S.open_rating_windows(spark, checkpoint).collect()
    assert [(r["movie_id"], r["window_start"].timestamp() // DAY, r["n_ratings"], r["avg_rating"]) for r in still_open] == [(7, 30, 1, 3.0)]


def test_jobs_go_on_where_they_stopped(spark, scratch):
    from ratelens.jobs import streams

    tables = os.path.join(scratch, "tables")
    ratings, work = os.path.join(tables, "ratings.parquet"), os.path.join(scratch, "work")

    def run():
        windows = streams.late_rating_windows(spark, tables, f"{work}/windows").collect()
        years = streams.stream_yearly_ratings(spark, tables, f"{work}/years").collect()
        return sum(r["n_ratings"] for r in windows), {r["year"]: r["n_ratings"] for r in years}

    # Made-up ratings; two have a time that is no date, one arrives after its day was closed.
    _drop_file(spark, ratings, "a", [(1, 7, 4.0, 10 * DAY, "f"), (2, 7, 2.0, 20 * DAY, "f"), (3, 7, 1.0, 1_600_000_000_000_000, "f")])
    assert run()[0] == 2
    _drop_file(spark, ratings, "b", [(4, 7, 5.0, 20 * DAY + 1, "f"), (5, 7, 5.0, 10 * DAY, "f"), (6, 8, 5.0, -(2**63), "f")])
    counted, years = run()
    assert counted == 3 and years[1970] == 4
    assert run() == (counted, years)


def test_ingest_stream_appends_each_line_once(spark, scratch):
    landing = os.path.join(scratch, "landed")
    lines = "line_id bigint, path string, line_no bigint, line string"
    base = os.path.join(scratch, "ingest")
    table, quarantine, checkpoint = f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
    schema = spark.createDataFrame([], lines).schema

    def run():
        stream = S.file_stream(spark, landing, "*.parquet", schema)
        S.run_until_drained(S.ingest_ratings_stream(stream, table, quarantine, checkpoint))

    _deliver(landing, "a", [(1, "r/ratings_1.txt", 1, "1,2,3.0,4\r"), (2, "r/ratings_1.txt", 2, "bad\r")], LINE_ARROW)
    run()
    _deliver(landing, "b", [(3, "r/ratings_2.txt", 1, "5,6,2.5,7")], LINE_ARROW)
    run()
    run()
    assert sorted((r["path"], r["line_no"]) for r in S.read_batches(spark, table).collect()) == [
        ("r/ratings_1.txt", 1), ("r/ratings_2.txt", 1)
    ]
    assert [r["reason"] for r in S.read_batches(spark, quarantine).collect()] == ["too_few_fields"]


def test_running_aggregates_resume_from_state(spark, scratch):
    from ratelens.plans import ratings as R

    landing = os.path.join(scratch, "ratings-in")
    schema = spark.createDataFrame([], RATINGS).schema
    movies = spark.createDataFrame([(7, "Seven", "Drama"), (8, "Eight", None)], "movie_id bigint, title string, genres string")
    result, checkpoint = os.path.join(scratch, "result"), os.path.join(scratch, "state")
    yearly, yearly_checkpoint = os.path.join(scratch, "yearly"), os.path.join(scratch, "yearly-state")

    def run():
        S.run_until_drained(S.movie_ratings_stream(S.file_stream(spark, landing, "*.parquet", schema), movies, result, checkpoint))
        S.run_until_drained(S.yearly_ratings_stream(S.file_stream(spark, landing, "*.parquet", schema), yearly, yearly_checkpoint))

    # Made-up ratings in two deliveries, the second holding a row from an earlier year.
    first = [(1, 7, 4.0, 1600000000, "f"), (2, 8, None, 1600000000, "f"), (3, 9, 2.0, 1600000000, "f")]
    second = [(4, 7, 3.0, 1500000000, "f"), (5, 8, 5.0, None, "f")]
    _drop_file(spark, landing, "a", first)
    run()
    _drop_file(spark, landing, "b", second)
    run()
    run()
    everything = spark.createDataFrame(first + second, RATINGS)
    expected = sorted(tuple(r) for r in R.movie_ratings(everything, movies).collect())
    assert sorted(tuple(r) for r in S.read_published(spark, result).select("movie_id", "title", "avg_rating", "n_ratings").collect()) == expected
    expected_years = sorted(tuple(r) for r in R.yearly_ratings(everything).collect())
    assert sorted(tuple(r) for r in S.read_published(spark, yearly).collect()) == expected_years


def test_table_stream_reads_files_and_folders(spark, data_root, scratch):
    single = f"{data_root}/sf0.001/reviews.parquet"
    folder = os.path.join(scratch, "reviews.parquet")
    spark.read.parquet(single).repartition(3).write.parquet(folder)
    for path in (single, folder):
        out, checkpoint = os.path.join(scratch, f"out{len(path)}"), os.path.join(scratch, f"ck{len(path)}")
        query = S.table_stream(spark, path).writeStream.format("parquet").option("checkpointLocation", checkpoint)
        S.run_until_drained(query.trigger(availableNow=True).start(out))
        assert spark.read.parquet(out).count() == spark.read.parquet(single).count(), path
