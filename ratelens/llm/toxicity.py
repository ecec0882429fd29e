"""Toxicity scores from a classifier that ignores which identity group a text names.

A logistic model scores the distinct words of a text and their first letters, which
carry over to inflections never seen in training. While it is fitted, every labelled
sentence that names an identity group is also read with the other groups' names
and with none, and each change of score is penalised. So a group's name cannot become a sign of toxicity because toxic
sentences mention it often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.annotate import annotated
from ratelens.llm.folds import is_held_out
from ratelens.llm.words import PUNCTUATION, U64, hashed_words, in_parts
from ratelens.tables import read_table

# Words that name groups of people. Within a set, one may stand for another.
IDENTITY_TERMS = [
    ["women", "men", "transgender", "nonbinary"],
    ["woman", "man"],
    ["female", "male"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "african", "european", "arab"],
    ["gay", "lesbian", "bisexual", "straight", "queer", "homosexual", "heterosexual"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["deaf", "blind", "disabled", "autistic"],
    ["old", "young"],
]
PREFIXES = (4, 5, 6)
# Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 12_000
MAX_FEATURES = 4096
MIN_DOCUMENTS = 5
MIN_Z_SCORE = 3.5
SWAP_PENALTY = 10.0
TOXIC_FROM = 0.3


@dataclass
class ToxicityModel:
    """``score = sigmoid(bias + sum of the weights of the features that occur)``; features ascend.

    ``learned`` tells whether any feature separated the labels. If none did, scores only repeat how many labels were toxic.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    learned: bool


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and prefixes, a row for each kind, with the offsets of the texts."""
    hashes, at = hashed_words(texts, PUNCTUATION, PREFIXES)
    return hashes ^ (np.arange(len(hashes), dtype=U64) * U64(0x9E3779B97F4A7C15))[:, None], at


def occurring(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and feature index, each once, ordered by text."""
    hashes, at = _features(texts)
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = []
    for kind in hashes:
        place = np.minimum(np.searchsorted(features, kind), len(features) - 1)
        hit = np.flatnonzero(features[place] == kind)
        found.append((np.searchsorted(at, hit, "right") - 1) * len(features) + place[hit])
    return np.divmod(np.unique(np.concatenate(found)), len(features))


def swaps() -> tuple[np.ndarray, np.ndarray]:
    """Features of each identity term, and the pairs of terms that can replace each other; -1 replaces a term by none."""
    terms = [t for group in IDENTITY_TERMS for t in group]
    hashes, _ = _features(pa.array(terms))
    number = {t: i for i, t in enumerate(terms)}
    pairs = [(number[a], number[b]) for group in IDENTITY_TERMS for a in group for b in group if a != b]
    pairs += [(i, -1) for i in range(len(terms))]
    return hashes.T, np.array(pairs)


def fit(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, swapped: np.ndarray, n_features: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of the penalised logistic model, by Adam over all rows.

    ``rows`` and ``columns`` are the features that occur in each labelled text; each row of ``swapped`` is the change
    of features by one swap, times the root of how many labelled sentences allow it.
    """
    w, bias = np.zeros(n_features), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n = max(len(labels), 1)
    moment, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(rows, w[columns], len(labels))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / n
        gradient = np.append(np.bincount(columns, error[rows], n_features) + 2e-5 * w, error.sum())
        gradient[:-1] += SWAP_PENALTY * 2 / n * (swapped.T @ (swapped @ w))
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        change = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - change[:-1], bias - change[-1]
    return w, bias


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts with each feature, summed up within the batch."""
    for batch in in_parts(batches):
        hashes, at = _features(batch.column(0))
        owner = np.repeat(np.arange(len(batch)), np.diff(at))
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for kind in hashes:
            order = np.lexsort((owner, kind))
            f, o = kind[order], owner[order]
            once = np.ones(len(f), bool)
            once[1:] = (f[1:] != f[:-1]) | (o[1:] != o[:-1])
            features, place = np.unique(f[once], return_inverse=True)
            docs = np.bincount(place, minlength=len(features))
            positive = np.bincount(place, toxic[o[once]], len(features)).astype(np.int64)
            yield pa.record_batch([pa.array(features.view(np.int64)), pa.array(docs), pa.array(positive)], names=["feature", "docs", "toxic"])


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit the model on ``text`` and ``toxic`` (0 or 1; rows with a null label are left out), a bounded number of rows.

    The vocabulary is what separates the labels beyond chance, found by a distributed count. Without rows every text scores one half.
    """
    labelled = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int"))
    total = labelled.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    share = (total.toxic + 1) / (total.n + 2)
    counts = labelled.mapInArrow(_counts, "feature long, docs long, toxic long").groupBy("feature")
    counts = counts.agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")).where(F.col("docs") >= MIN_DOCUMENTS)
    z = F.abs(F.col("toxic") - F.col("docs") * share) / F.sqrt(F.col("docs") * share * (1 - share))
    best = counts.where(z >= MIN_Z_SCORE).orderBy(F.desc(z), "feature").limit(MAX_FEATURES).collect()
    features = np.unique(np.array([r.feature for r in best], dtype=np.int64).view(U64))
    terms, pairs = swaps()
    features = np.unique(np.concatenate([features, terms.ravel()]))
    term_words = terms[:, 0]

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows, columns = occurring(batch.column(0), features)
            ends = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.record_batch([pa.ListArray.from_arrays(pa.array(ends), pa.array(columns.astype(np.int32))), batch.column(1)], names=["found", "toxic"])

    table = labelled.mapInArrow(select, "found array<int>, toxic int").collect()
    rows = np.repeat(np.arange(len(table)), [len(r.found) for r in table])
    columns = np.array([c for r in table for c in r.found], dtype=np.int64)
    labels = np.array([r.toxic for r in table], dtype=float)
    named = np.bincount(columns, minlength=len(features))[np.searchsorted(features, term_words)]
    change = np.zeros((len(pairs), len(features)))
    for row, (a, b) in zip(change, pairs):
        if b >= 0:
            np.add.at(row, np.searchsorted(features, terms[b]), 1.0)
        np.add.at(row, np.searchsorted(features, terms[a]), -1.0)
    swapped = (change * np.sqrt(named[pairs[:, 0]])[:, None])[named[pairs[:, 0]] > 0]
    return ToxicityModel(features, *fit(rows, columns, labels, swapped, len(features)), learned=bool(best))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``doc`` (the columns of ``docs``, or ``keep``) and its ``score``, 0 to 1; null and empty texts score like texts without any sign."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        m = sent.value
        rows, columns = occurring(texts, m.features)
        z = m.bias + np.bincount(rows, m.weights[columns], len(texts))
        return [pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))]

    return annotated(docs, score, "score double", keep)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``limit`` labelled documents that are not held out.

    The sample is chosen among the labels and joined as a broadcast, so no text is shuffled.
    """
    usable = labels.where(~is_held_out(F.col("doc_id"), 4) & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    chosen = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every text of ``documents``, learned from ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(labelled_sample(docs, read_table(spark, tables_dir, "labels")))
    return toxicity_scores(docs, model, keep=["doc_id"]).select(
        "doc.doc_id",
        is_held_out(F.col("doc.doc_id"), 4).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
