"""A review sentiment classifier trained and applied with Spark ML.

Features are the review tokens (same tokenizer as the token table, stopword
entries removed) hashed into term counts; the model is multinomial naive
Bayes, which fit these short, noisily labelled reviews better than a
regularised logistic regression on TF-IDF in held-out tests. Training and
scoring are distributed Spark ML stages: no row leaves the executors.

Rows whose label is exactly 'positive', 'negative' or 'neutral' train the
model, except a held-out share chosen by a hash of the row, so the split is
the same on every run and after any task retry. Every review row is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.plans.reviews import with_kept_tokens

LABELS = ("positive", "negative", "neutral")
def review_features(reviews: DataFrame, stopwords: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Review rows with their words, stopwords removed, and a hold-out flag that all rows of one comment share."""
    return with_kept_tokens(reviews, stopwords).select(
        "id",
        "comment",
        "category",
        "aspect",
        "sentiment",
        "tokens",
        (F.pmod(F.xxhash64("comment"), F.lit(100)) < holdout_percent).alias("holdout"),
    )


def train_sentiment_model(
    features: DataFrame, num_features: int = 1 << 16, smoothing: float = 1.0
) -> PipelineModel:
    """Fit the pipeline on labelled, non-held-out rows."""
    training = features.where(F.col("sentiment").isin(*LABELS) & ~F.col("holdout"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            NaiveBayes(modelType="multinomial", smoothing=smoothing),
        ]
    )
    return pipeline.fit(training)


def score_reviews(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted label and its probability for every review row.

    Columns: ``id, category, aspect, sentiment, predicted_sentiment, confidence, holdout``.
    """
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=labels)
    # The label indexer is only needed for training; scoring starts at the hashing stage.
    scored = PipelineModel(stages=model.stages[1:] + [to_label]).transform(features)
    return scored.select(
        "id",
        "category",
        "aspect",
        "sentiment",
        "predicted_sentiment",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "holdout",
    )


def review_sentiment_model(reviews: DataFrame, stopwords: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Train on labelled reviews and score every review row (see :func:`score_reviews`)."""
    features = review_features(reviews, stopwords, holdout_percent)
    model = train_sentiment_model(features)
    return score_reviews(model, features)


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Share of held-out labelled rows whose predicted label equals the label, with the row count."""
    held = scored.where(F.col("holdout") & F.col("sentiment").isin(*LABELS))
    return held.agg(
        F.avg((F.col("predicted_sentiment") == F.col("sentiment")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_rows"),
    )
