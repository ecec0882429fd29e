"""Review analysis jobs over a folder holding reviews and stopwords.

The token table is the hand-over point between jobs, as in a batch pipeline:
each run writes it as tab-separated text and the word analyses
read every part file back before counting. They take the path of a stored table, or make their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import WHITE_SPACE
from ratelens.jobs._io import stored_report, stored_tsv
from ratelens.operators.partitioning import spread
from ratelens.plans import quality as Q
from ratelens.plans import reports as P
from ratelens.plans import reviews as V
from ratelens.plans import sentiment_model as M
from ratelens.session import work_path
from ratelens.sources.text_files import read_tokens
from ratelens.sources.tsv import write_tsv
from ratelens.tables import read_table


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def _text_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews for text work (tokenizing), spread over all cores if the table has few partitions."""
    return spread(_reviews(spark, folder))


def _stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stopwords")


def _stored_tokens(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """Tokenize all reviews, store the token table as TSV and read it back."""
    make = V.review_tokens_compat if compat else V.review_tokens
    tokens = make(_text_reviews(spark, tables_dir), _stopwords(spark, tables_dir))
    return stored_tsv(spark, tokens, "review_tokens_compat" if compat else "review_tokens")


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token table with stopwords removed, stored as TSV."""
    return _stored_tokens(spark, tables_dir)


def review_tokens_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token table with stopwords kept and multiplied, stored as TSV."""
    return _stored_tokens(spark, tables_dir, compat=True)


def review_tokens_by_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token table of words separated by white space alone, stopwords removed, stored as TSV."""
    tokens = V.review_tokens(_text_reviews(spark, tables_dir), _stopwords(spark, tables_dir), WHITE_SPACE)
    return stored_tsv(spark, tokens, "review_tokens_by_whitespace")


def category_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five two-word phrases per category."""
    return V.category_phrases(_text_reviews(spark, tables_dir), _stopwords(spark, tables_dir))


def token_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stopword-free token table after a write to TSV and a read of the whole folder."""
    return _stored_tokens(spark, tables_dir)


def _ordered_tsv(spark: SparkSession, df: DataFrame, name: str, *order) -> DataFrame:
    return stored_tsv(spark, df, name).orderBy(*order)


def _token_table(spark: SparkSession, tables_dir: str, tokens_path: str | None, compat: bool = False) -> DataFrame:
    """The token table stored at ``tokens_path``, or one made now."""
    return read_tokens(spark, tokens_path) if tokens_path else _stored_tokens(spark, tables_dir, compat)


def frequent_words(spark: SparkSession, tables_dir: str, tokens_path: str | None = None) -> DataFrame:
    """Words with more than 500 stored token rows, stored as TSV."""
    counts = V.frequent_words(_token_table(spark, tables_dir, tokens_path))
    return _ordered_tsv(spark, counts, "frequent_words", F.desc("cnt"), F.asc("word"))


def frequent_words_compat(spark: SparkSession, tables_dir: str, tokens_path: str | None = None) -> DataFrame:
    """Words with more than 500 rows of the stopword-keeping token table."""
    return V.frequent_words(_token_table(spark, tables_dir, tokens_path, compat=True))


def top_category_words(spark: SparkSession, tables_dir: str, tokens_path: str | None = None) -> DataFrame:
    """Top five words per category from the stored token table, stored as TSV."""
    return stored_tsv(spark, V.top_category_words(_token_table(spark, tables_dir, tokens_path)), "top_category_words")


def top_positive_words(spark: SparkSession, tables_dir: str, tokens_path: str | None = None) -> DataFrame:
    """Top five words per category in positive reviews, stored as TSV."""
    return stored_tsv(spark, V.top_positive_words(_token_table(spark, tables_dir, tokens_path)), "top_positive_words")


def top_negative_words(spark: SparkSession, tables_dir: str, tokens_path: str | None = None) -> DataFrame:
    """Top five words per category in negative reviews, stored as TSV."""
    return stored_tsv(spark, V.top_negative_words(_token_table(spark, tables_dir, tokens_path)), "top_negative_words")


def write_word_results(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Tokenize all reviews once and write the token table and every word result made from it, as TSV under ``out_dir``.

    Fails if an output exists.
    """
    base = out_dir.rstrip("/")
    write_tsv(V.review_tokens(_text_reviews(spark, tables_dir), _stopwords(spark, tables_dir)), f"{base}/tokens")
    tokens = read_tokens(spark, f"{base}/tokens")
    for make in (V.frequent_words, V.top_category_words, V.top_positive_words, V.top_negative_words):
        write_tsv(make(tokens), f"{base}/{make.__name__}")


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.review_tokens(_text_reviews(spark, tables_dir), _stopwords(spark, tables_dir))


def top_aspect_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five words per aspect."""
    return V.top_aspect_words(_tokens(spark, tables_dir))


def top_words_by_category_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five words per category and sentiment value."""
    return V.top_words_by_category_sentiment(_tokens(spark, tables_dir))


def sentiment_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequency per sentiment value."""
    return V.sentiment_word_counts(_tokens(spark, tables_dir))


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and distinct words per category."""
    return V.category_vocabulary(_tokens(spark, tables_dir))


def stopword_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of kept tokens that are stopwords, per category."""
    return V.stopword_share(_text_reviews(spark, tables_dir), _stopwords(spark, tables_dir))


def reviews_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows per category, stored as TSV."""
    counts = V.reviews_per_category(_reviews(spark, tables_dir))
    return _ordered_tsv(spark, counts, "reviews_per_category", F.desc("cnt"), F.asc_nulls_first("category"))


def reviews_per_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows per aspect, stored as TSV."""
    return stored_tsv(spark, V.reviews_per_aspect(_reviews(spark, tables_dir)), "reviews_per_aspect")


def aspect_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows per category, aspect and sentiment."""
    return V.aspect_sentiment_counts(_reviews(spark, tables_dir))


def _stored_lines(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    df.select("line").where(F.col("line").isNotNull()).write.mode("errorifexists").text(work_path(spark, name))
    return df


def top_positive_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aspect(s) with the most positive rows; display lines written as text."""
    top = V.top_positive_aspect(_reviews(spark, tables_dir))
    return _stored_lines(spark, top, "top_positive_aspect")


def top_negative_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aspect(s) with the most negative rows; display lines written as text."""
    top = V.top_negative_aspect(_reviews(spark, tables_dir))
    return _stored_lines(spark, top, "top_negative_aspect")


def review_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of review rows per label problem."""
    return Q.review_label_audit(_reviews(spark, tables_dir))


def copied_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments appearing under several review ids."""
    return Q.copied_comments(_reviews(spark, tables_dir))


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab-separated category counts as numbered lines, written as text."""
    return stored_report(spark, P.category_report(_reviews(spark, tables_dir)), "category_report")


def word_polarity_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the words most typical of positive and of negative reviews."""
    return V.word_polarity_lexicon(_tokens(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words above 500 token rows with estimated counts."""
    return V.approx_frequent_words(_tokens(spark, tables_dir))


def approx_top_category_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five words per category with estimated frequencies."""
    return V.approx_top_category_words(_tokens(spark, tables_dir))


def review_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a sentiment classifier on the reviews, save it, and return every review row scored."""
    features = M.review_features(_text_reviews(spark, tables_dir), _stopwords(spark, tables_dir))
    model = M.train_sentiment_model(features)
    model.write().save(work_path(spark, "review_sentiment_model"))
    return M.score_reviews(model, features)


def distinctive_category_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five words per category by tf-idf over category documents."""
    return V.distinctive_category_words(_tokens(spark, tables_dir))


def review_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tokens per review row by category and sentiment: rows, mean, quartiles, maximum."""
    return V.review_length_stats(_text_reviews(spark, tables_dir), _stopwords(spark, tables_dir))
