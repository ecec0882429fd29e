"""Drawing the documents of a corpus that look most like a target set, by importance resampling.

Words are hashed into buckets. The log ratio of a bucket's share in the target texts to its share in the corpus is what a word of
it gains; an array of these gains scores every document in one pass. Random Gumbel noise, fixed by the document's id, turns "the highest
scores" into a sample that favours high weights without taking only those.

The cutoff is found by selection, not by sorting all documents: every partition reports the median of its remaining keys, the median
of these medians, weighted by how many keys remain, splits them, and at least a quarter of them is discarded each round. Only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.annotate import annotated
from ratelens.llm.stored import stored
from ratelens.llm.words import PUNCTUATION, in_parts, text_bytes
from ratelens.operators.lines import number_rows
from ratelens.tables import read_table

PIECE_BYTES = 1 << 20
# Words up to this many bytes are hashed together, one byte of all of them at a time.
SHORT_WORD = 48
# Keys that are few enough to be looked through at once.
FEW_KEYS = 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _crc_table() -> np.ndarray:
    rest = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        rest = np.where(rest & 1, np.uint32(0xEDB88320) ^ (rest >> 1), rest >> 1).astype(np.uint32)
    return rest


_CRC = _crc_table()


def _checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start[i]:end[i]]`` for each word."""
    length = end - start
    longest_first = np.argsort(-length, kind="stable")
    at, length = start[longest_first], length[longest_first]
    crc = np.full(len(at), 0xFFFFFFFF, dtype=np.uint32)
    n_long = int(np.searchsorted(-length, -SHORT_WORD, "left"))
    for k in range(int(length[n_long]) if n_long < len(length) else 0):
        n = int(np.searchsorted(-length, -k, "left"))  # words with more than k bytes
        some = crc[n_long:n]
        crc[n_long:n] = _CRC[(some ^ data[at[n_long:n] + k]) & 0xFF] ^ (some >> 8)
    crc ^= np.uint32(0xFFFFFFFF)
    for i in range(n_long):
        crc[i] = zlib.crc32(data[at[i] : at[i] + length[i]])
    out = np.empty_like(crc)
    out[longest_first] = crc
    return out


def word_buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket of every word of the texts and the index of its text, a piece at a time; A-Z count as a-z."""
    # A line break behind each text keeps words of neighbours apart.
    nothing, end = (pa.scalar(s, pa.large_string()) for s in ("", "\n"))
    data, text_at = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), nothing, end))
    low = 0
    while low < len(data):
        high = min(low + PIECE_BYTES, len(data))
        while not PUNCTUATION[data[low:high]].any():  # a longer word
            high = min(low + 2 * (high - low), len(data))
        high = low + int(np.flatnonzero(PUNCTUATION[data[low:high]])[-1]) + 1
        piece = _LOWER[data[low:high]]
        edges = np.flatnonzero(np.diff(~PUNCTUATION[piece], prepend=False))
        start, end = edges[0::2], edges[1::2]
        yield (_checksums(piece, start, end) % np.uint32(buckets)).astype(np.int64), np.searchsorted(text_at, start + low, "right") - 1
        low = high


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of all texts fall into each bucket; tasks add up their own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in in_parts(batches):
            for bucket, _ in word_buckets(batch.column("text"), buckets):
                counts += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat that a word of each bucket speaks for the target, rounded down; one word is added to every bucket."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = (((t + 1) * (all_corpus + n)) / ((s + 1) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def _weigh(gains: np.ndarray):
    def weigh(texts: pa.Array) -> list[pa.Array]:
        words, weight = (np.zeros(len(texts), dtype=np.int64) for _ in range(2))
        for bucket, text in word_buckets(texts, len(gains)):
            words += np.bincount(text, minlength=len(texts))
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            sums = np.concatenate([[0], np.cumsum(gains[bucket])])
            weight += sums[ends[1:]] - sums[ends[:-1]]
        return [pa.array(words), pa.array(weight)]

    return weigh


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate, rounded down, from the SHA-256 of seed and id; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(drawn)))


def _before(keys: list[np.ndarray], key: tuple[int, ...]) -> np.ndarray:
    """Which keys (in columns, the first decides) are lower than ``key``."""
    lower = np.zeros(len(keys[0]), dtype=bool)
    for column, value in zip(reversed(keys), reversed(key)):
        lower = (column < value) | ((column == value) & lower)
    return lower


def key_at(keys: DataFrame, place: int) -> tuple[int, ...]:
    """The key at ``place`` (from 0) in ascending order of the rows of ``keys``, which are distinct rows of longs.

    Weighted median of medians: each round is one pass over the stored keys, and at least a quarter of those that remain drops out.
    Partitions hold their own keys only; a few numbers from each reach the driver.
    """
    names = keys.columns
    low: tuple[int, ...] | None = None  # keys from here on remain,
    high: tuple[int, ...] | None = None  # and keys below this one
    split: tuple[int, ...] | None = None

    def remaining(columns: list[np.ndarray]) -> list[np.ndarray]:
        keep = np.ones(len(columns[0]), dtype=bool)
        if low is not None:
            keep &= ~_before(columns, low)
        if high is not None:
            keep &= _before(columns, high)
        return [c[keep] for c in columns]

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [remaining([c.to_numpy(zero_copy_only=False) for c in batch.columns]) for batch in batches]
        if not parts:
            return
        columns = [np.concatenate(c) for c in zip(*parts)]
        lower = np.zeros(len(columns[0]), dtype=bool) if split is None else _before(columns, split)
        for is_lower in (True, False):
            side = [c[lower == is_lower] for c in columns]
            n = len(side[0])
            if n:
                middle = np.lexsort(side[::-1])[n // 2]
                yield pa.record_batch([pa.array([is_lower]), pa.array([n]), *[pa.array([int(c[middle])]) for c in side]], names=["lower", "n", *names])

    schema = "lower boolean, n long, " + ", ".join(f"`{c}` long" for c in names)
    while True:
        found = [(r[0], r[1], tuple(r[2:])) for r in keys.mapInArrow(medians, schema).collect()]
        n_lower = sum(n for is_lower, n, _ in found if is_lower)
        go_lower = place < n_lower
        if split is not None:
            low, high = (low, split) if go_lower else (split, high)
        place -= 0 if go_lower else n_lower
        side = sorted((key, n) for is_lower, n, key in found if is_lower == go_lower)
        total = sum(n for _, n in side)
        if total <= FEW_KEYS:
            last = keys.mapInArrow(lambda batches: (pa.record_batch(remaining([c.to_numpy(zero_copy_only=False) for c in b.columns]), names=names) for b in batches), keys.schema)
            return sorted(tuple(r) for r in last.collect())[place]
        passed = 0
        for split, n in side:
            passed += n
            if 2 * passed >= total:
                break


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, seed: int = 2024, keep: Sequence[str] | None = None
) -> DataFrame:
    """``doc``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; the drawn ones are those with a rank.

    Of the documents with at least ``min_words`` words, the ``percent`` with the highest scores are drawn, rounded down; ties go to the smaller
    ``doc_id`` (a whole number), null last. ``doc`` holds the columns in ``keep``, by default all but ``text``. Null and empty texts have no words and
    weigh 0. Repeated rows are documents of their own with the same score. Without target texts the noise and the smoothed corpus shares decide.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    kept = [c for c in docs.columns if c != "text"] if keep is None else list(keep)
    carried = kept if "doc_id" in kept else [*kept, "doc_id"]
    scored = annotated(docs, _weigh(gains), "n_features long, weight long", keep=carried)
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc.doc_id"), seed))
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "scored-documents")
    order = [(-F.col("score")).alias("_score"), F.coalesce(F.col("doc.doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("_id"), F.col("_row")]
    wanted = F.col("n_features") >= min_words
    n_drawn = scored.where(wanted).count() * percent // 100
    doc = F.struct(*[F.col("doc")[c].alias(c) for c in kept]).alias("doc")
    columns = [doc, "n_features", "weight", "score"]
    if not n_drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    keys = scored.where(wanted).select(*order)
    last = F.struct(*[F.lit(value).cast("long").alias(name) for name, value in zip(keys.columns, key_at(keys, n_drawn - 1))])
    drawn = wanted & (F.struct(*order) <= last)
    ranked = number_rows(scored.where(drawn), [F.desc("score"), F.asc_nulls_last("doc.doc_id"), F.asc("_row")], "rank")
    return ranked.select(*columns, F.col("rank").cast("long")).unionAll(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all ``documents`` drawn for likeness to the ``benchmark`` texts, ranked, and the scores of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = importance_ranks(docs, read_table(spark, tables_dir, "benchmark"))
    return ranks.select("doc.doc_id", "n_features", "weight", "score", "rank")
