"""Language identification with a bidirectional gated recurrent network over bytes.

One network reads each piece of a text forwards and one backwards; at every byte
the two states together give a probability for each language, and a document's languages
are the means over all its bytes. The network is trained with numpy by backpropagation
through time on pieces of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.annotate import annotated
from ratelens.llm.folds import is_held_out
from ratelens.llm.words import text_bytes
from ratelens.operators.ranking import top_k_per_group
from ratelens.tables import read_table

UNDETERMINED = "und"
HIDDEN = 8
PIECE_BYTES = 48
# Pieces read side by side.
BATCH = 4096
# Labelled documents of each language that the network is trained on, at most, and how much of each.
TRAINING_DOCUMENTS = 400
TRAINING_CHARS = 480
# Documents drawn for each one wanted, since texts without a letter fall away.
SPARE_DRAWS = 4
STEPS = 500


@dataclass
class LanguageModel:
    """Weights of both directions, each ``(input table, recurrent, output)``, and the output's bias."""

    languages: list[str]
    directions: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    bias: np.ndarray


def pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into pieces: bytes as ``(place, piece)``, which places are filled, and each piece's text."""
    counts = -(-np.diff(at) // PIECE_BYTES)
    owner = np.repeat(np.arange(len(counts)), counts)
    start = at[:-1][owner] + PIECE_BYTES * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    place = start[None, :] + np.arange(PIECE_BYTES)[:, None]
    filled = place < at[1:][owner]
    return np.where(filled, data[np.minimum(place, max(len(data) - 1, 0))] if len(data) else 0, 0), filled, owner


def _read(x: np.ndarray, filled: np.ndarray, table: np.ndarray, u: np.ndarray, backwards: bool, trace: list | None = None) -> np.ndarray:
    """States at every place, ``(place, hidden, piece)``. Gates: keep, reset, candidate. Unfilled places leave the state at 0."""
    h = np.zeros((HIDDEN, x.shape[1]), np.float32)
    states = np.empty((len(x), HIDDEN, x.shape[1]), np.float32)
    partial = not filled.all()
    for t in range(len(x))[:: -1 if backwards else 1]:
        given = table.take(x[t], axis=1)
        back = u @ h
        gates = given[: 2 * HIDDEN]
        gates += back[: 2 * HIDDEN]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        keep, reset = gates[:HIDDEN], gates[HIDDEN:]
        candidate = np.tanh(given[2 * HIDDEN :] + reset * back[2 * HIDDEN :])
        if trace is not None:
            trace.append((t, h, keep, reset, candidate, back[2 * HIDDEN :]))
        h = candidate + keep * (h - candidate)
        if partial:
            h *= filled[t]
        states[t] = h
    return states


def probabilities(model: LanguageModel, x: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Language probabilities at every place, ``(place, language, piece)``, and the states of both directions."""
    states = [_read(x, filled, table, u, backwards=bool(i)) for i, (table, u, _) in enumerate(model.directions)]
    scores = sum(np.matmul(out, s) for (_, _, out), s in zip(model.directions, states)) + model.bias[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores, states


def gradients(model: LanguageModel, x: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all filled places and its gradient for each weight array, by backpropagation through time."""
    traces: list[list] = [[], []]
    states = [_read(x, filled, table, u, bool(i), traces[i]) for i, (table, u, _) in enumerate(model.directions)]
    scores = sum(np.matmul(out, s) for (_, _, out), s in zip(model.directions, states)) + model.bias[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    p = np.exp(scores)
    p /= p.sum(axis=1, keepdims=True)
    n = filled.sum()
    pieces_ = np.arange(x.shape[1])
    loss = -float((np.log(p[:, labels, pieces_] + 1e-12) * filled).sum() / n)
    p[:, labels, pieces_] -= 1
    p *= (filled / n)[:, None, :]
    found = []
    for (table, u, out), s, trace in zip(model.directions, states, traces):
        d_table, d_u = np.zeros_like(table), np.zeros_like(u)
        d_out = np.einsum("tcn,thn->ch", p, s)
        d_h = np.zeros_like(s[0])
        for t, before, keep, reset, candidate, back in reversed(trace):
            d_h = (d_h + out.T @ p[t]) * filled[t]
            d_candidate = d_h * (1 - keep) * (1 - candidate**2)
            d_keep = d_h * (before - candidate) * keep * (1 - keep)
            d_reset = d_candidate * back * reset * (1 - reset)
            d_given = np.concatenate([d_keep, d_reset, d_candidate])
            d_back = np.concatenate([d_keep, d_reset, d_candidate * reset])
            for row, values in zip(d_table, d_given):
                row += np.bincount(x[t], values, table.shape[1])
            d_u += d_back @ before.T
            d_h = d_h * keep + u.T @ d_back
        found += [d_table, d_u, d_out]
    return loss, [*found, p.sum(axis=(0, 2))]


def train(languages: list[str], texts: list[str], labels: list[int], steps: int = STEPS, batch: int = 256) -> LanguageModel:
    """Fit the network by Adam on random pieces of the texts, all languages equally often."""
    rng = np.random.default_rng(0)
    arrays = []
    for _ in range(2):
        arrays += [rng.normal(0, 0.3, (3 * HIDDEN, 256)), rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN)), rng.normal(0, 0.3, (len(languages), HIDDEN))]
    arrays = [a.astype(np.float32) for a in [*arrays, np.zeros(len(languages))]]
    model = LanguageModel(languages, [tuple(arrays[:3]), tuple(arrays[3:6])], arrays[6])
    x, filled, owner = pieces(*text_bytes(pa.array(texts, pa.string())))
    label = np.array(labels, dtype=np.int64)[owner]
    by_language = [np.flatnonzero(label == i) for i in range(len(languages))]
    if len(languages) < 2 or not all(len(b) for b in by_language):
        return model
    moments, squares = [np.zeros_like(a) for a in arrays], [np.zeros_like(a) for a in arrays]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(b, -(-batch // len(languages))) for b in by_language])
        _, gradient = gradients(model, x[:, rows], filled[:, rows], label[rows])
        rate = 0.02 * (1 - 0.9 * step / steps)
        for a, g, m, s in zip(arrays, gradient, moments, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            a -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def training_texts(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``lang`` and an excerpt of ``text`` for at most ``limit`` labelled documents of each language.

    The excerpts start at changing places, so headers and endings don't stand for whole texts. Documents are drawn by a hash of
    their id. A language's count tells up to which hash its sample can reach, so the rows to rank don't grow with the corpus.
    """
    docs = docs.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    # One row per language, as many as the network has outputs.
    counts = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    drawn = F.xxhash64("doc_id")
    reach = F.lit(2.0**64 * SPARE_DRAWS * limit) / F.col("n") - F.lit(2.0**63)
    docs = docs.join(F.broadcast(counts), "lang").where(drawn.cast("double") <= reach)
    room = F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0)) + 1
    excerpt = F.substr("text", (F.pmod(F.xxhash64("doc_id", F.lit(1)), room) + 1).cast("int"), F.lit(TRAINING_CHARS))
    usable = docs.where(F.col("text").rlike(r"\p{L}")).select("lang", excerpt.alias("text"), drawn.alias("drawn"))
    return top_k_per_group(usable, ["lang"], [F.col("drawn"), F.col("text")], limit).select("lang", "text")


def learned_languages(docs: DataFrame) -> LanguageModel:
    """Train on ``text`` and ``lang`` of a bounded number of documents."""
    rows = training_texts(docs).collect()
    languages = sorted({r.lang for r in rows})
    rows.sort(key=lambda r: (r.lang, r.text))
    return train(languages, [r.text for r in rows], [languages.index(r.lang) for r in rows])


def document_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``doc`` (the columns of ``docs``, or ``keep``), ``lang_pred`` and its mean probability ``score``.

    Every byte of the text counts. A text that is null or has no letter is ``und`` with score 0, and so is every text if no language was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> list[pa.Array]:
        m = sent.value
        data, at = text_bytes(texts)
        pooled = np.zeros((len(texts), len(m.languages)))
        low = 0
        step = BATCH * PIECE_BYTES
        while low < len(texts) and m.languages:
            # A few texts at a time, or a part of a long one.
            high = max(low + 1, int(np.searchsorted(at, at[low] + step, "right")) - 1)
            for first in range(int(at[low]), max(int(at[high]), int(at[low]) + 1), step):
                part = np.clip(at[low : high + 1], first, first + step if high == low + 1 else at[high]) - first
                x, filled, owner = pieces(data[first : first + int(part[-1])], part)
                if len(owner):
                    p, _ = probabilities(m, x, filled)
                    sums = (p * filled[:, None, :]).sum(axis=0)
                    for i, row in enumerate(sums):
                        pooled[low:high, i] += np.bincount(owner, row, high - low)
                if high > low + 1:
                    break
            low = high
        means = pooled / np.maximum(np.diff(at), 1)[:, None]
        if not m.languages:
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        best = means.argmax(axis=1)
        return [pa.array(m.languages, pa.string()).take(pa.array(best)), pa.array(np.minimum(means.max(axis=1), 1.0))]

    lettered = docs.withColumn("_has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = annotated(lettered, identify, "lang_pred string, score double", [*(docs.columns if keep is None else keep), "_has_letter"])
    known = F.col("doc._has_letter")
    return found.select(
        F.col("doc").dropFields("_has_letter").alias("doc"),
        F.when(known, F.col("lang_pred")).otherwise(F.lit(UNDETERMINED)).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(F.lit(0.0)).alias("score"),
    )


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = learned_languages(docs.where(~is_held_out(F.col("doc_id"), 4) & F.col("doc_id").isNotNull()))
    return document_languages(docs.drop("lang"), model, keep=["doc_id"]).select(
        "doc.doc_id", is_held_out(F.col("doc.doc_id"), 4).alias("held_out"), "lang_pred", "score"
    )
