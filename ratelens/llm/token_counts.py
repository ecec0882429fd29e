"""Token counts of a corpus for every context limit, from one exact length histogram.

Documents are encoded with a given public tokenizer and counted by their encoded
length. Everything a training run asks about context limits follows from that
histogram: sums over the longer lengths give, for each limit, how many documents
and tokens lie beyond it and how many tokens are left when documents are cut there.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.operators.reuse import materialize
from ratelens.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# How byte-level BPE splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Lengths in one block of the suffix sums.
BLOCK = 1024


# White space, as the tokenizer sees it, in runs so long that its look-ahead would exhaust the stack.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@lru_cache(maxsize=2)
def _token_counter(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    by_words, whole = (
        tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={}) for pattern in (SPLIT_PATTERN, r"(?s:.+)")
    )

    def count(text: str) -> int:
        n, at = 0, 0
        for gap in LONG_GAP.finditer(text):
            # All of a gap but its last character is one piece; at the end of the text, all of it.
            end = gap.end() - (gap.end() < len(text))
            n += len(by_words.encode_ordinary(text[at : gap.start()])) + len(whole.encode_ordinary(text[gap.start() : end]))
            at = end
        return n + len(by_words.encode_ordinary(text[at:]))

    return count


def encoded_lengths(texts: DataFrame, rank_file: str) -> DataFrame:
    """``n_tokens`` for each row of ``texts`` (a column ``text``); a null or empty text has 0.

    ``rank_file`` holds the tokenizer's byte pairs and ranks. It is read once, where the session starts, and sent to the tasks.
    """
    with open(rank_file, "rb") as f:
        ranks = texts.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_counter(ranks.value)
        for batch in batches:
            lengths = [tokens(t.as_py() or "") for t in batch.column(0)]
            yield pa.record_batch([pa.array(lengths, pa.int64())], names=["n_tokens"])

    return texts.select("text").mapInArrow(count, "n_tokens long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """One row for each length ``context_limit`` that occurs in ``n_tokens``, for documents cut at that length.

    ``n_docs`` have exactly this length, ``longer_docs`` are cut, ``longer_tokens`` are all tokens of those documents,
    ``kept_tokens`` is what is left of the corpus, ``total_tokens`` is all of it, and ``quantile`` is the share of documents
    that fit. Between two listed limits, ``kept_tokens`` grows by ``longer_docs`` of the lower one for each token more.
    No rows for no documents.
    """
    histogram = materialize(lengths.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count(F.lit(1)).alias("n_docs")))
    block = F.floor(F.col("context_limit") / BLOCK)
    tokens = F.col("context_limit") * F.col("n_docs")
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = histogram.groupBy(block.alias("_block")).agg(F.sum("n_docs").alias("_docs"), F.sum(tokens).alias("_tokens"))
    blocks = blocks.select(
        "_block",
        F.coalesce(F.sum("_docs").over(longer), F.lit(0)).alias("_docs_after"),
        F.coalesce(F.sum("_tokens").over(longer), F.lit(0)).alias("_tokens_after"),
    )
    totals = histogram.agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens")).first()
    inside = Window.partitionBy("_block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    docs_after = F.col("_docs_after") + F.coalesce(F.sum("n_docs").over(inside), F.lit(0))
    tokens_after = F.col("_tokens_after") + F.coalesce(F.sum(tokens).over(inside), F.lit(0))
    summed = histogram.withColumn("_block", block).join(blocks, "_block").select(
        "context_limit", "n_docs", docs_after.alias("longer_docs"), tokens_after.alias("longer_tokens")
    )
    total = F.lit(totals.tokens).cast("long")
    return summed.select(
        "*",
        (total - F.col("longer_tokens") + F.col("context_limit") * F.col("longer_docs")).alias("kept_tokens"),
        total.alias("total_tokens"),
        (F.lit(1.0) - F.col("longer_docs") / F.lit(totals.docs)).alias("quantile"),
    )


def corpus_context_limits(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of ``documents`` for every context limit; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return context_limits(encoded_lengths(read_table(spark, tables_dir, "documents"), os.path.join(folder, RANK_FILE)))
