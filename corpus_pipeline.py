"""From raw documents to a training mix, in stages that each read what the last one wrote.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents with the columns it was given: language identification
drops texts without a determinable language and fills in missing ones, the toxicity model drops toxic ones, one document of each group of near
duplicates stays, documents with benchmark passages go, and the last stage repeats or leaves out documents to mix the sources.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import decontamination, jaccard_join, language_id, mixing, toxicity
from ratelens.llm.folds import is_held_out
from ratelens.llm.stored import stored
from ratelens.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Documents whose text is in a language that can be told; null texts and texts without letters go.

    A missing ``lang`` is filled with the predicted language. With ``wanted``, only texts predicted to be in one of these languages stay.
    If no document names its language, there is none to learn, and every text with a letter stays as it is.
    """
    labelled = docs.where(~is_held_out(F.col("doc_id"), 4) & F.col("doc_id").isNotNull())
    model = language_id.learned_languages(labelled)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.document_languages(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    if wanted is not None:
        found = found.where(F.col("lang_pred").isin(*wanted))
    return found.select(*[F.coalesce("doc.lang", "lang_pred").alias("lang") if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; a model that found no sign of toxicity in the labels rejects none."""
    model = toxicity.train(toxicity.labelled_sample(docs, read_table(spark, tables_dir, "labels")))
    if not model.learned:
        return docs
    return toxicity.toxicity_scores(docs, model).where(F.col("score") < toxicity.TOXIC_FROM).select("doc.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items."""
    return decontamination.decontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: whole documents, each as often as its source's weight asks."""
    return mixing.mixed_documents(docs, mixing.cyclic_weights(docs))


STAGES = [
    ("language identification", identify_languages),
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents``; each result is stored in the session's shared work folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
