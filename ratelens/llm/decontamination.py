"""Finding and removing documents that contain benchmark passages, with suffix arrays of the documents.

A task takes a shard of documents, leaves out the words that no benchmark item has (no match can contain them), and
sorts all remaining suffixes: the shard's suffix array. Every suffix of every item is looked up in it by binary
search. Neighbouring finds join into the longest verbatim matches, with their places in document and item.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.annotate import annotated
from ratelens.llm.stored import stored
from ratelens.llm.words import PUNCTUATION, hashed_words
from ratelens.tables import read_table

# Shortest match in words; an item of fewer words has to match as a whole.
MATCH_WORDS = 13
# Suffixes are sorted in shards of about so many words.
SHARD_WORDS = 1_000_000
# Characters of benchmark text that are sent to the tasks at once; more items take further passes over the documents.
PASS_CHARS = 32 << 20
_MATCHES = "matches array<struct<item_id: string, item_start: long, start: long, n_words: long>>"


@dataclass
class Suffixes:
    """The suffixes of benchmark items, cut at ``MATCH_WORDS``: word numbers with 0 behind the end."""

    vocabulary: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    ids: list[str | None]


def _as_bytes(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * MATCH_WORDS}").ravel()


def item_suffixes(ids: list, texts: list) -> Suffixes:
    words, at = hashed_words(pa.array(texts, pa.string()), PUNCTUATION)
    vocabulary = np.unique(words)
    numbers = np.concatenate([np.searchsorted(vocabulary, words) + 1, np.zeros(MATCH_WORDS, np.int64)])
    sizes = np.diff(at)
    lengths = np.minimum(sizes, MATCH_WORDS)
    counts = np.where(sizes > 0, sizes - lengths + 1, 0)
    items = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(len(items)) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = numbers[(at[:-1][items] + starts)[:, None] + np.arange(MATCH_WORDS)]
    rows[np.arange(MATCH_WORDS) >= lengths[items][:, None]] = 0
    return Suffixes(vocabulary, rows, lengths[items], items, starts, [None if i is None else str(i) for i in ids])


def find_in_shard(words: np.ndarray, at: np.ndarray, wanted: Suffixes) -> np.ndarray:
    """Longest matches as rows of document, item, start in the item, start in the document, and words."""
    place = np.minimum(np.searchsorted(wanted.vocabulary, words), len(wanted.vocabulary) - 1)
    numbers = np.where(wanted.vocabulary[place] == words, place + 1, 0)
    # How far the known words reach from each position, within its document.
    unknown = np.append(np.flatnonzero(numbers == 0), len(numbers))
    ends = np.repeat(at[1:], np.diff(at))
    position = np.arange(len(numbers))
    reach = np.minimum(unknown[np.searchsorted(unknown, position)], ends) - position
    suffixes = np.flatnonzero(reach >= wanted.lengths.min())
    padded = np.concatenate([numbers, np.zeros(MATCH_WORDS, np.int64)])
    rows = padded[suffixes[:, None] + np.arange(MATCH_WORDS)]
    rows[np.arange(MATCH_WORDS) >= reach[suffixes][:, None]] = 0
    keys = _as_bytes(rows)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]

    upper = wanted.keys.copy()
    upper[np.arange(MATCH_WORDS) >= wanted.lengths[:, None]] = 0xFFFFFFFF
    low = np.searchsorted(keys, _as_bytes(wanted.keys), "left")
    high = np.searchsorted(keys, _as_bytes(upper), "right")
    counts = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(counts)), counts)
    found = suffixes[low[which] + np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)]

    items, starts = wanted.items[which], wanted.starts[which]
    order = np.lexsort((found, found - starts, items))
    found, items, starts, lengths = found[order], items[order], starts[order], wanted.lengths[which][order]
    docs = np.searchsorted(at, found, "right") - 1
    new = np.ones(len(found), bool)
    new[1:] = (items[1:] != items[:-1]) | (found[1:] != found[:-1] + 1) | (starts[1:] != starts[:-1] + 1) | (docs[1:] != docs[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found)) - 1 if len(first) else first
    spans = found[last] - found[first] + lengths[first]
    return np.stack([docs[first], items[first], starts[first], found[first] - at[docs[first]], spans], axis=1)


def _matcher(wanted: Callable[[], Suffixes]) -> Callable[[pa.Array], list[pa.Array]]:
    def match(texts: pa.Array) -> list[pa.Array]:
        known = wanted()
        words, at = hashed_words(texts, PUNCTUATION)
        found = [np.zeros((0, 5), np.int64)]
        low = 0
        while low < len(texts) and len(known.items):
            high = max(low + 1, int(np.searchsorted(at, at[low] + SHARD_WORDS, "right")) - 1)
            if at[high] > at[low]:
                rows = find_in_shard(words[at[low] : at[high]], at[low : high + 1] - at[low], known)
                found.append(rows + np.array([low, 0, 0, 0, 0]))
            low = high
        rows = np.concatenate(found)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 3], rows[:, 0]))]
        ends = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
        ids = pa.array(known.ids, pa.string()).take(pa.array(rows[:, 1]))
        spans = pa.StructArray.from_arrays([ids, *[pa.array(rows[:, i]) for i in (2, 3, 4)]], names=["item_id", "item_start", "start", "n_words"])
        return [pa.array(np.diff(at).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), spans)]

    return match


def covered_words(matches: Column) -> Column:
    """Words inside any of the matches, which are ordered by their start."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def add(so_far: Column, m: Column) -> Column:
        end = m["start"] + m["n_words"]
        new = F.greatest(F.lit(0).cast("long"), end - F.greatest(so_far["end"], m["start"]))
        return F.struct(F.greatest(so_far["end"], end).alias("end"), (so_far["words"] + new).alias("words"))

    return F.aggregate(matches, start, add, lambda x: x["words"])


def benchmark_matches(docs: DataFrame, items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``doc`` (the columns of ``docs``, or ``keep``), its ``n_words``, ``n_hit`` words inside matches, and the ``matches``.

    ``docs`` needs ``text``; ``items`` has ``item_id`` and ``text``. A match is a verbatim run of at least 13 words of an item, or a
    whole shorter item, as long as it goes; ``item_start`` and ``start`` count words from 0. Words are letters and digits, and A-Z count
    as a-z. Null and empty texts have no words and match nothing; an item without an id is found like others. Repeated
    items give a match each, and repeated documents a row each.
    """
    items = items.select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // PASS_CHARS + 1
    result = docs
    columns = list(docs.columns)
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        sent = docs.sparkSession.sparkContext.broadcast(item_suffixes([r.item_id for r in rows], [r.text for r in rows]))
        wanted = keep if i == passes - 1 and keep is not None else columns
        if i:
            result = result.select("doc.*", F.struct("matches").alias("_earlier"))
            wanted = [*wanted, "_earlier"]
        result = annotated(result, _matcher(lambda sent=sent: sent.value), f"n_words long, {_MATCHES}", wanted)
        if i:
            both = F.array_sort(F.concat("doc._earlier.matches", "matches"), lambda a, b: (a["start"] - b["start"]).cast("int"))
            result = result.select(F.col("doc").dropFields("_earlier").alias("doc"), "n_words", both.alias("matches"))
        if i < passes - 1:
            result = stored(result, "benchmark-pass")
    return result.select("doc", "n_words", covered_words(F.col("matches")).alias("n_hit"), "matches")


def is_contaminated() -> Column:
    """At least a twentieth of the words lies inside matches."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    return benchmark_matches(docs, items).where(~is_contaminated()).select("doc.*")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``, how much of it comes from which ``benchmark`` items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
