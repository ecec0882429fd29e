"""Judging URLs by a list of allowed and blocked hosts and paths.

A listed entry is a canonical URL without its scheme, such as ``example.com/en/``. It
fits its host, all subdomains of it, and every path that starts with its path.
A URL therefore has one candidate key for each number of labels in a listed host and
each length of a listed path, however long its own host is. A blocked Bloom filter (each key sets eight bits
inside one 256-bit block) drops nearly all keys that are not listed; an exact
hash join of the rest with the list removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.bloom import MAX_BLOCKS, block_count, with_membership
from ratelens.operators.joins import bounded_broadcast
from ratelens.tables import read_table

# (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``page`` (the columns of ``pages`` as a struct), ``host``, ``path``, ``rule`` and ``verdict`` for each row.

    ``pages`` needs ``url``; ``rules`` has ``host``, ``path`` and ``verdict``. The longest entry that fits decides; of an
    entry listed twice the lesser verdict holds (``allow`` before ``block``). Without one, ``rule`` is null and the verdict
    is ``default``. Null URLs and URLs without ``://`` have an empty host and path. Repeated rows are judged one by one,
    whatever their ids; empty tables give no rows or defaults only.
    """
    labels = sorted(r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect() if r[0] > 0)  # few: a host has at most 127
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict", F.length("path").alias("_length"))
    listed = listed.groupBy("key").agg(F.min("verdict").alias("_verdict"), F.min("_length").alias("_length"))
    n_keys = listed.count()
    lengths = [r[0] for r in listed.select("_length").distinct().collect()]  # at most as many as a URL has characters
    judged = pages.select(
        F.struct(*[pages[c] for c in pages.columns]).alias("page"),
        url_host(pages["url"]).alias("host"),
        url_path(pages["url"]).alias("path"),
        F.monotonically_increasing_id().alias("_row"),
    )
    parts = F.split("host", r"\.")
    suffixes = F.array_compact(F.array(*[F.when(F.size(parts) >= n, F.array_join(F.slice(parts, -n, n), ".")) for n in labels]))
    prefixes = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]
    keys = F.flatten(F.transform(suffixes, lambda s: F.array_compact(F.array(*[F.concat(s, p) for p in prefixes])))) if lengths else F.array(F.lit(""))
    probes = judged.withColumn("key", F.explode_outer(keys))
    probes = with_membership(probes, "key", listed.select("key"), block_count(n_keys, max_blocks), "_maybe")
    # A key that the filter drops gets a value that no entry has, and its own for each row, so no join task collects them.
    passed = probes.withColumn("key", F.when(F.col("_maybe"), F.col("key")).otherwise(F.concat(F.lit("\0"), F.col("_row"))))
    found = passed.join(bounded_broadcast(listed.select("key", "_verdict")), "key", "left")
    best = F.max(F.when(F.col("_verdict").isNotNull(), F.struct(F.length("key").alias("n"), F.col("key"), F.col("_verdict"))))
    return (
        found.groupBy("_row")
        .agg(F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("_best"))
        .select(
            "page", "host", "path", F.col("_best.key").alias("rule"), F.coalesce("_best._verdict", F.lit(default)).alias("verdict")
        )
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding list entry and verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.sql(
        "select * from values " + ", ".join(f"('{h}', '{p}', '{v}')" for h, p, v in RULES) + " as rules(host, path, verdict)"
    )
    return judge_urls(pages, rules).select("page.page_id", "host", "path", "rule", "verdict")
