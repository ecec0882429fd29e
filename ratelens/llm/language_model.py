"""Scoring texts with a bigram language model smoothed by deleted interpolation.

The probability of a word mixes three maximum-likelihood estimates: after the word before it, by itself,
and even over the vocabulary. How much each counts depends on how often the context occurs, in buckets
that double. Expectation-maximisation finds the mixture on held-out counts: those of some training
documents, each looked up with its own words deleted from the totals.

Texts are packed into blocks. A block asks for each of its distinct words and word pairs once, in
sorted messages to ranges of the hashed key space; a range adds up what all blocks counted
and answers in the same order. So frequent words cost no more than rare ones, and no table of
the corpus is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelens.llm.folds import is_held_out
from ratelens.llm.stored import stored
from ratelens.llm.words import U64, WHITE_SPACE, hashed_words, mix
from ratelens.tables import read_table

BLOCK_BYTES = 4 << 20
# One range of keys for so many bytes of text.
RANGE_BYTES = 6 << 20
# One in so many training documents also serves to find the mixture.
MIXTURE_FOLDS = 16
START, END = U64(0xA5A5A5A5A5A5A5A5), U64(0x5A5A5A5A5A5A5A5A)
BUCKETS = 40
ESTIMATES = 3
# Ratios of estimates are rounded to steps of 2 ** (1 / 8) when the mixture is learned.
STEPS_PER_DOUBLING = 8
_NONE = -1000


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``doc``, ``text``, ``training``, ``mixture`` to compressed blocks of one kind of document each."""
    for batch in batches:
        for mixture in (False, True):
            rows = batch.filter(pa.compute.equal(batch.column("mixture"), mixture))
            sizes = np.cumsum(pa.compute.binary_length(rows.column("text").fill_null("")).to_numpy(zero_copy_only=False)) if len(rows) else np.zeros(0)
            low = 0
            while low < len(rows):
                before = sizes[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, "right")))
                part = rows.slice(low, high - low)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(part)
                yield pa.record_batch(
                    [pa.array([mixture]), pa.array([int(sizes[high - 1] - before)]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                    names=["mixture", "n_bytes", "content"],
                )
                low = high


def _to_bytes(values: np.ndarray) -> bytes:
    """Numbers as bytes, all their first bytes before all second ones, so that leading zeros compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


class Block:
    """The tokens of a block: every text's words and one end, each with the token before it."""

    def __init__(self, content: bytes):
        self.rows = pa.ipc.open_stream(content).read_all().combine_chunks()
        words, at = hashed_words(self.rows.column("text"), WHITE_SPACE)
        sizes = np.diff(at)
        self.doc = np.repeat(np.arange(len(sizes)), sizes + 1)
        self.ends = np.cumsum(sizes + 1)
        self.tokens = np.full(len(self.doc), END)
        is_word = np.ones(len(self.doc), bool)
        is_word[self.ends - 1] = False
        self.tokens[is_word] = words
        before = np.concatenate([[START], self.tokens[:-1]])
        before[self.ends[:-1]] = START
        self.training = self.rows.column("training").to_numpy()[self.doc].astype(float)
        self.words, self.word = np.unique(self.tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(before * U64(0x9E3779B97F4A7C15) + self.tokens), return_inverse=True)
        # A text's start is a context as often as its end is a token.
        self.before = np.concatenate([[0], self.word[:-1]])
        self.before[np.concatenate([[0], self.ends[:-1]])] = np.searchsorted(self.words, END)

    def counts(self, which: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(which, self.training, size).astype(np.int64)


def _ask(ranges: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                block = Block(content.as_py())
                for kind, keys, which in ((1, block.words, block.word), (2, block.pairs, block.pair)):
                    counts = block.counts(which, len(keys))
                    borders = np.searchsorted((keys >> U64(32)) * U64(ranges) >> U64(32), np.arange(ranges + 1))
                    some = [(r, a, b) for r, (a, b) in enumerate(zip(borders[:-1], borders[1:])) if b > a]
                    yield pa.record_batch(
                        [
                            pa.array([number] * len(some), pa.int64()),
                            pa.array([kind] * len(some), pa.int32()),
                            pa.array([r for r, _, _ in some], pa.int32()),
                            pa.array([_to_bytes(np.diff(keys[a:b], prepend=U64(0))) for _, a, b in some], pa.binary()),
                            pa.array([_to_bytes(counts[a:b]) for _, a, b in some], pa.binary()),
                        ],
                        names=["block", "kind", "range", "keys", "counts"],
                    )

    return ask


def _answer(messages: pa.Table) -> pa.Table:
    """Totals for the keys of each message, in its order; a last row has how many keys occur and how often."""
    keys = [np.cumsum(_from_bytes(k.as_py(), U64), dtype=U64) for k in messages.column("keys")]
    counts = np.concatenate([_from_bytes(c.as_py(), np.int64) for c in messages.column("counts")])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
    answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    n = len(keys)
    return pa.table(
        {
            "block": pa.array([*messages.column("block").to_pylist(), None], pa.int64()),
            "kind": pa.array([messages.column("kind")[0].as_py()] * (n + 1), pa.int32()),
            "range": pa.array([messages.column("range")[0].as_py()] * (n + 1), pa.int32()),
            "totals": pa.array([*map(_to_bytes, answers), None], pa.binary()),
            "distinct": pa.array([0] * n + [int((totals > 0).sum())], pa.int64()),
            "occurring": pa.array([0] * n + [int(totals.sum())], pa.int64()),
        }
    )


def _looked_up(answers: pa.Table, kind: int) -> np.ndarray:
    rows = answers.filter(pa.compute.equal(answers.column("kind"), kind)).sort_by("range")
    return np.concatenate([_from_bytes(t.as_py(), np.int64) for t in rows.column("totals")])


def estimates(pair: np.ndarray, before: np.ndarray, word: np.ndarray, total: float, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """The estimates for each token, one a row, and the bucket of its context."""
    p = np.empty((ESTIMATES, len(pair)))
    p[0] = pair / np.maximum(before, 1)
    p[1] = word / np.maximum(total, 1)
    p[2] = 1 / (vocabulary + 1)
    return p, np.where(before > 0, np.log2(np.maximum(before, 1)).astype(np.int64) + 1, 0)


def _own(doc: np.ndarray, which: np.ndarray, size: int) -> np.ndarray:
    """How often each token's key occurs in its own document."""
    _, place, n = np.unique(doc * size + which, return_inverse=True, return_counts=True)
    return n[place]


def _held_out_ratios(total: int, vocabulary: int):
    def collect(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        cells = np.zeros((0, 3), np.int64)
        for content in blocks.column("content"):
            b = Block(content.as_py())
            words, pairs = _looked_up(answers, 1), _looked_up(answers, 2)
            own_word = _own(b.doc, b.word, len(b.words))
            own_before = _own(b.doc, b.before, len(b.words))
            left = total - np.diff(np.concatenate([[0], b.ends]))[b.doc]
            p, bucket = estimates(
                pairs[b.pair] - _own(b.doc, b.pair, len(b.pairs)), words[b.before] - own_before, words[b.word] - own_word, left, vocabulary
            )
            with np.errstate(divide="ignore"):
                ratios = [np.where(x > 0, np.round(STEPS_PER_DOUBLING * np.log2(x / p[2])), _NONE) for x in p[:2]]
            cells = np.concatenate([cells, np.stack([bucket, *ratios], axis=1).astype(np.int64)])
        cells, n = np.unique(cells, axis=0, return_counts=True)
        return pa.table({"bucket": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": n})

    return collect


def learn_mixture(cells: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of the estimates for each bucket, by expectation-maximisation.

    A row of ``cells`` is a bucket, the rounded logarithms of how far the first two estimates exceed the even one, and how many
    held-out tokens are alike in these. One pretended token for each estimate keeps all weights above 0.
    """
    bucket, n = cells[:, 0], cells[:, 3]
    likelihood = np.where(cells[:, 1:3] == _NONE, 0.0, 2.0 ** (cells[:, 1:3] / STEPS_PER_DOUBLING))
    likelihood = np.column_stack([likelihood, np.ones(len(cells))])
    weights = np.full((BUCKETS, ESTIMATES), 1 / ESTIMATES)
    for _ in range(rounds):
        shares = weights[bucket] * likelihood
        shares *= (n / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, s, BUCKETS) for s in shares.T], axis=1) + 1.0
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _scorer(total: int, vocabulary: int, weights: np.ndarray, schema: StructType):
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        content = blocks.column("content")[0].as_py()
        b = Block(content)
        words, pairs = _looked_up(answers, 1), _looked_up(answers, 2)
        count = words[b.word]
        p, bucket = estimates(pairs[b.pair], words[b.before], count, total, vocabulary)
        chosen = weights[bucket].T
        # An unseen context says nothing; its share goes to the other estimates.
        chosen = np.where(bucket == 0, chosen * np.array([0.0, 1.0, 1.0])[:, None], chosen)
        probability = (chosen * p).sum(axis=0) / chosen.sum(axis=0)
        n = len(b.ends)
        values = [
            np.diff(np.concatenate([[0], b.ends])),
            np.bincount(b.doc, count > 0, n).astype(np.int64),
            np.full(n, total),
            np.bincount(b.doc, np.log10((count + 1) / (total + vocabulary + 1)), n),
            np.bincount(b.doc, np.log10(probability), n),
        ]
        return pa.Table.from_arrays([b.rows.column("doc"), *[pa.array(v) for v in values]], names=schema.names)

    return score


def language_model_scores(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score all texts with a model of those where ``is_training`` holds.

    Returns ``doc`` (the columns of ``docs`` but ``text``), ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (with add-one word frequencies) and ``score``, both the log10 of the text's probability. A token
    is a word between white space, A-Z as a-z, or a text's end; null and empty texts have their end alone. Repeated rows count and score each. Without
    training texts all estimates but the even one are 0.
    """
    kept = [c for c in docs.columns if c != "text"]
    drawn = F.pmod(F.xxhash64("text", *kept), F.lit(MIXTURE_FOLDS)) == 0
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("doc"), "text", F.coalesce(is_training, F.lit(False)).alias("training"), drawn.alias("mixture"))
    rows = rows.withColumn("mixture", F.col("training") & F.col("mixture"))
    packed = rows.mapInArrow(_pack, "mixture boolean, n_bytes long, content binary")
    blocks = stored(packed.withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    ranges = int((blocks.agg(F.sum("n_bytes")).first()[0] or 0) // RANGE_BYTES + 1)
    asked = blocks.select("block", "content").mapInArrow(_ask(ranges), "block long, kind int, range int, keys binary, counts binary")
    answers = asked.groupBy("kind", "range").applyInArrow(
        _answer, "block long, kind int, range int, totals binary, distinct long, occurring long"
    )
    answers = stored(answers, "token-counts")
    sums = answers.where("block is null and kind = 1").agg(F.sum("distinct").alias("distinct"), F.sum("occurring").alias("occurring")).first()
    total, vocabulary = sums.occurring or 0, sums.distinct or 0

    answers = answers.where("block is not null").select("block", "kind", "range", "totals")
    held = blocks.where("mixture").select("block", "content")
    asked_by_held = answers.join(held.select("block"), "block", "left_semi")
    cells = held.groupBy("block").cogroup(asked_by_held.groupBy("block")).applyInArrow(
        _held_out_ratios(total, vocabulary), "bucket long, pair long, word long, n long"
    )
    # As many rows as there are buckets and rounded ratios, whatever the size of the corpus.
    cells = cells.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    weights = learn_mixture(np.array(cells, dtype=np.int64).reshape(-1, 4))

    schema = StructType().add("doc", rows.schema["doc"].dataType)
    for field in StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double"):
        schema = schema.add(field)
    return blocks.select("block", "content").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scorer(total, vocabulary, weights, schema), schema
    )


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language model scores of all ``documents``; every seventh or so is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"), 7)
    return language_model_scores(docs, ~held_out).select(
        "doc.doc_id", is_held_out(F.col("doc.doc_id"), 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
