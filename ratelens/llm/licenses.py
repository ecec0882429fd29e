"""Finding license notices in texts with MinHash over overlapping windows.

Texts are read in overlapping windows sized for the notices sought. The smallest
hashes of a window's word pairs, one for each of several orders, are looked up among those of
the notices: each order is a band of its own, and one common value makes a notice a candidate. A
notice fills at least about 45% of a window that holds it, so at least one of twelve bands agrees with a chance above 99.9%.
Exact containment of the notice's word pairs then decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ratelens.tables import read_table

# Notices by which texts are usually placed under a license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
MIN_CONTAINMENT = 0.8
# One constant for each order of the hashes: "smallest" means closest to it. Their leading digits spread them evenly.
ORDERS = [(i << 60) - (1 << 63) + 0x5851F42D4C957 * (i + 1) for i in range(2, 14)]
SEGMENT_WORDS = 4096
# Punctuation and space between words; A-Z are lower-cased before.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), _GAP)


def _pairs(words: Column) -> Column:
    """Hash of each word and the next; the last word stands alone."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _once(**columns: Column) -> Column:
    """A struct in a one-row explode, so that later uses read the computed values instead of computing them again."""
    return F.explode(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))


def _reordered(hashes: Column, order: int) -> Column:
    return F.transform(hashes, lambda x: x.bitwiseXOR(F.lit(order)))


def notice_bands(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """``license``, its word pair hashes ``pairs``, ``n_words``, and ``smallest`` by each of the orders."""
    rows = F.array(*[F.struct(F.lit(n).alias("license"), F.lit(t).alias("text")) for n, t in notices.items()])
    words = F.filter(_words(F.col("text")), lambda w: w != "")
    table = spark.range(1).select(F.inline(rows)).select("license", words.alias("words"))
    pairs = F.slice(_pairs(F.col("words")), 1, F.greatest(F.size("words") - 1, F.lit(1)))
    table = table.select("license", F.size("words").alias("n_words"), F.array_distinct(pairs).alias("pairs"))
    return table.withColumn("smallest", F.array(*[F.array_min(_reordered(F.col("pairs"), o)) for o in ORDERS]))


def _windows_around(place: Column, top: int) -> Column:
    """The windows for notices of up to ``top`` words that hold a word pair: ``at``, ``width`` in word pairs, ``top``."""
    stride = max(1, top // 4)
    width = max(1, top + stride - 2)  # holds any such notice, wherever it starts
    first = F.greatest(F.ceil((place - width) / stride), F.lit(0)) * stride + 1
    starts = F.sequence(first.cast("int"), place, F.lit(stride))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.lit(width).alias("width"), F.lit(top).alias("top")))


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc`` (the columns of ``docs`` but ``text``), ``license``, ``containment`` and ``start_word`` of each notice that a text holds.

    A notice is found if a window holds at least ``min_containment`` of its word pairs, and of no other notice more; the fullest
    window counts, then the first. Null and empty texts hold none, repeated rows are read one by one, and a text can hold several notices.
    """
    table = notice_bands(docs.sparkSession, notices).collect()  # as many rows as there are notices
    kept = [c for c in docs.columns if c != "text"]
    rows = docs.where(docs["text"].isNotNull()).select(
        F.struct(*[docs[c] for c in kept], F.monotonically_increasing_id().alias("_row")).alias("doc"), _once(words=_words(docs["text"])).alias("w")
    )
    # Texts of any length become segments that overlap by more than the largest window.
    starts = F.sequence(F.lit(0), F.size("w.words") - 1, F.lit(SEGMENT_WORDS))
    overlap = 2 * max(r.n_words for r in table)
    segments = rows.select("doc", "w", F.explode(starts).alias("segment"))
    segments = segments.select("doc", "segment", _once(words=F.slice("w.words", F.col("segment") + 1, F.lit(SEGMENT_WORDS + overlap))).alias("s"))
    segments = segments.select("doc", "segment", _once(pairs=_pairs(F.col("s.words"))).alias("s"))

    # A window can only share a band with a notice where one of the notices' smallest pairs occurs; no other window needs its bands.
    smallest_pairs = sorted({value ^ order for r in table for value, order in zip(r.smallest, ORDERS)})
    places = F.filter(F.sequence(F.lit(1), F.size("s.pairs")), lambda i: F.get("s.pairs", i - 1).isin(smallest_pairs))
    tops = sorted({1 << (r.n_words - 1).bit_length() for r in table})
    near = segments.select("doc", "segment", "s.pairs", F.explode(places).alias("place"))
    windows = near.select("doc", "segment", "pairs", F.explode(F.concat(*[_windows_around(F.col("place"), t) for t in tops])).alias("window"))
    windows = windows.select("doc", "segment", "window", _once(pairs=F.slice("pairs", F.col("window.at"), F.col("window.width"))).alias("of"))
    bands = F.array(*[F.array_min(_reordered(F.col("of.pairs"), o)) for o in ORDERS])
    windows = windows.select("doc", "segment", "window", "of", _once(bands=bands).alias("b"))
    agrees = [
        (F.col("window.top") == t) & F.get("b.bands", F.lit(o)).isin([r.smallest[o] for r in table if t // 2 < r.n_words <= t])
        for t in tops
        for o in range(len(ORDERS))
    ]
    held = windows.where(reduce(lambda a, b: a | b, agrees))
    content = F.col("of.pairs")
    known = F.array(*[
        F.struct(F.lit(r.license).alias("license"), F.array(*[F.lit(p) for p in r.pairs]).alias("pairs")) for r in table
    ])
    shares = F.transform(
        known, lambda n: F.struct(n["license"].alias("license"), (F.size(F.array_intersect(content, n["pairs"])) / F.size(n["pairs"])).alias("containment"))
    )
    start = (F.col("segment") + F.col("window.at") - 1).alias("start_word")
    held = held.select("doc", start, _once(shares=shares).alias("of"))
    # Some notices differ in a word or two; only the fullest in a window is meant.
    most = F.greatest(F.array_max("of.shares.containment"), F.lit(min_containment))
    held = held.select("doc", "start_word", F.inline(F.filter("of.shares", lambda s: s["containment"] >= most)))
    best = F.max(F.struct("containment", (-F.col("start_word")).alias("start")))
    return held.groupBy("doc", "license").agg(best.alias("best")).select(
        F.col("doc").dropFields("_row").alias("doc"), "license", "best.containment", (-F.col("best.start")).alias("start_word")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in all ``documents``."""
    found = license_notices(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "license", "containment", "start_word")
