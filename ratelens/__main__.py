"""Run one job from the command line.

    python -m ratelens <job> <tables_dir> [--out PATH] [--show N]
    spark-submit --py-files ratelens.zip ratelens/__main__.py <job> <tables_dir> [--out PATH]

``job`` is a job name from ``ratelens.jobs`` (for example ``movie_ratings``,
``top_category_words`` or ``stream_movie_ratings``); ``python -m ratelens
--list`` prints them. The result is written as Parquet to ``--out`` (which
must not exist) or its first rows are printed.

    python -m ratelens build-tables <tables_dir> <file or folder> [...]

turns delivered text files (``movies.txt``, ``ratings_1.txt``, ``users.txt``,
``hotel-review.csv`` ...) into a table folder the jobs can read.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratelens.jobs import ingest, ratings, reviews, streams

JOB_MODULES = (ingest, ratings, reviews, streams)


def available_jobs() -> dict:
    """Public job functions that need only ``(spark, tables_dir)``, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = inspect.signature(fn).parameters
            needed = [p for p, given in params.items() if given.default is inspect.Parameter.empty]
            if fn.__module__ == module.__name__ and not name.startswith("_") and needed == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def _session(name: str):
    from pyspark.sql import SparkSession

    from ratelens.session import apply_recommended

    return apply_recommended(SparkSession.builder.appName(f"ratelens-{name}").getOrCreate())


def build_tables(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="ratelens build-tables", description="Build a table folder from text files.")
    parser.add_argument("tables_dir")
    parser.add_argument("paths", nargs="+")
    args = parser.parse_args(argv)
    ingest.build_tables_from_files(_session("build-tables"), args.paths, args.tables_dir)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["build-tables"]:
        return build_tables(argv[1:])
    parser = argparse.ArgumentParser(prog="ratelens", description="Run one ratelens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"give a job ({', '.join(sorted(jobs))}) and a tables folder")

    spark = _session(args.job)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
