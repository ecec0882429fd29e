"""Review text analyses: token tables, label counts, frequent and top words.

Inputs are ``reviews(id, comment, category, aspect, sentiment)``, one row per
(review, label) with labels as stored, and ``stopwords(sw)``, one row per
list entry (repeats and phrases kept).

Tokens: the comment is lower-cased, split at space, double quote, comma,
parentheses and asterisk, and a token is kept when it holds a letter and no
number (attached punctuation stays, so ``good.`` differs from ``good``).
Each token row carries its review row's id and labels.

The stopword list is a small fixed table; it is broadcast after its size is
checked, so removing stopwords never shuffles tokens by word (a shuffle on
word would send every occurrence of the commonest words to one task).
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.text import TOKEN_DELIMITERS, is_word, split_pieces, word_tokens
from ratelens.operators.aggregates import count_ids
from ratelens.operators.joins import bounded_broadcast
from ratelens.operators.ranking import rows_at_max, top_k_per_group
from ratelens.operators.reuse import materialize

TOKEN_COLUMNS = ("id", "category", "aspect", "sentiment", "word")
POSITIVE, NEGATIVE = "positive", "negative"
FREQUENT_MORE_THAN = 500
TOP_K = 5
# Stopwords that are sent to every task, at most.
SENT_STOPWORDS = 100_000


# ---------------------------------------------------------------- tokens


def word_occurrences(reviews: DataFrame, delimiters: str = TOKEN_DELIMITERS) -> DataFrame:
    """One row per kept token occurrence, before any stopword handling.

    Comments are split at the characters of ``delimiters``.
    The comment's pieces are exploded first and filtered as rows, so the
    split, the explode and the word test all run in generated code.
    """
    words = F.explode(split_pieces("comment", delimiters)).alias("word")
    pieces = reviews.select("id", "category", "aspect", "sentiment", words)
    return pieces.where((F.col("word") != F.lit("")) & is_word("word"))


def review_tokens(reviews: DataFrame, stopwords: DataFrame, delimiters: str = TOKEN_DELIMITERS) -> DataFrame:
    """Token table with stopwords removed (exact, case-sensitive comparison).

    Duplicate list entries change nothing. Columns: ``id, category, aspect, sentiment, word``.
    """
    listed = bounded_broadcast(stopwords.select(F.col("sw").alias("word")).distinct())
    return word_occurrences(reviews, delimiters).join(listed, "word", "left_anti").select(*TOKEN_COLUMNS)


def review_tokens_compat(reviews: DataFrame, stopwords: DataFrame, delimiters: str = TOKEN_DELIMITERS) -> DataFrame:
    """Token table with stopwords kept: a token equal to k list entries appears k times.

    This reproduces a left outer join of tokens to the stopword list whose
    result was never filtered. Columns: ``id, category, aspect, sentiment, word``.
    """
    entries = bounded_broadcast(stopwords.select(F.col("sw").alias("word"), F.lit(1).alias("_entry")))
    return word_occurrences(reviews, delimiters).join(entries, "word", "left").select(*TOKEN_COLUMNS)


def _counted_tokens(tokens: DataFrame) -> DataFrame:
    """Token rows that count: those whose review id is not null."""
    return tokens.where(F.col("id").isNotNull())


# ---------------------------------------------------------------- word counts


def frequent_words(tokens: DataFrame, more_than: int = FREQUENT_MORE_THAN) -> DataFrame:
    """Words with strictly more than ``more_than`` token rows, most frequent first.

    Token rows without an id are left out by the count, not by a filter: Spark would move a filter down to the lines of a
    stored token table and split each line again for it.
    Columns: ``word, cnt``; ordered by cnt descending, then word.
    """
    counts = tokens.groupBy("word").agg(F.count("id").alias("cnt"))
    # A word without any counted row is never listed.
    return counts.where(F.col("cnt") > max(more_than, 0)).orderBy(F.desc("cnt"), F.asc("word"))


def _word_freq(tokens: DataFrame, keys: list[str]) -> DataFrame:
    return _counted_tokens(tokens).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("freq"))


def _top_words(freq: DataFrame, group: list[str], k: int) -> DataFrame:
    return top_k_per_group(freq, group, [F.desc("freq"), F.asc("word")], k)


def top_category_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent words per category over all sentiments (ties by word).

    Columns: ``category, word, freq``.
    """
    return _top_words(_word_freq(tokens, ["category"]), ["category"], k)


def top_sentiment_words(tokens: DataFrame, sentiment: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent words per category among token rows of one exact sentiment label."""
    labelled = tokens.where(F.col("sentiment") == F.lit(sentiment))
    return _top_words(_word_freq(labelled, ["category"]), ["category"], k)


def top_positive_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent words per category in positive reviews. Columns: ``category, word, freq``."""
    return top_sentiment_words(tokens, POSITIVE, k)


def top_negative_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent words per category in negative reviews. Columns: ``category, word, freq``."""
    return top_sentiment_words(tokens, NEGATIVE, k)


def top_aspect_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent words per aspect. Columns: ``aspect, word, freq``."""
    return _top_words(_word_freq(tokens, ["aspect"]), ["aspect"], k)


def top_words_by_category_sentiment(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent words per (category, sentiment), every label value included.

    Columns: ``category, sentiment, word, freq``.
    """
    return _top_words(_word_freq(tokens, ["category", "sentiment"]), ["category", "sentiment"], k)


def category_phrases(reviews: DataFrame, stopwords: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent two-word phrases per category (ties by phrase).

    Both words are tokens with only spaces between them; phrases may overlap. A phrase goes if it or one of its words is a
    stopword entry. Phrases are counted first, so the stopword joins see each one once per category.
    Columns: ``category, phrase, freq``.
    """
    stretches = F.explode(split_pieces("comment", TOKEN_DELIMITERS.replace(" ", ""))).alias("stretch")
    words = F.filter(F.split("stretch", " +"), lambda w: w != F.lit(""))
    rows = reviews.where(F.col("id").isNotNull()).select("category", stretches).select("category", words.alias("words"))
    following = F.slice("words", F.lit(2), F.size("words")).alias("second")
    pairs = rows.select("category", F.col("words").alias("first"), following)
    pairs = pairs.select("category", F.inline(F.arrays_zip("first", "second"))).where(is_word("first") & is_word("second"))
    freq = pairs.groupBy("category", "first", "second").agg(F.count(F.lit(1)).alias("freq"))
    freq = freq.withColumn("phrase", F.concat_ws(" ", "first", "second"))
    listed = bounded_broadcast(stopwords.select("sw").distinct())
    for column in ("first", "second", "phrase"):
        freq = freq.join(listed, F.col(column) == F.col("sw"), "left_anti")
    return top_k_per_group(freq.select("category", "phrase", "freq"), ["category"], [F.desc("freq"), F.asc("phrase")], k)


def sentiment_word_counts(tokens: DataFrame) -> DataFrame:
    """Frequency of every word under each sentiment value. Columns: ``sentiment, word, freq``."""
    return _word_freq(tokens, ["sentiment"])


def category_vocabulary(tokens: DataFrame) -> DataFrame:
    """Per category, token rows and distinct words. Columns: ``category, n_tokens, n_words``."""
    return (
        _counted_tokens(tokens)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_tokens"), F.count_distinct("word").alias("n_words"))
    )


def stopword_share(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per category, kept tokens, how many equal a stopword entry, and their share.

    Tokens are counted once per occurrence (never multiplied by repeated list
    entries). Columns: ``category, n_tokens, n_stopwords, share``.
    """
    listed = bounded_broadcast(stopwords.select(F.col("sw").alias("word"), F.lit(True).alias("_sw")).distinct())
    marked = _counted_tokens(word_occurrences(reviews)).join(listed, "word", "left")
    per_category = marked.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count("_sw").alias("n_stopwords")
    )
    return per_category.withColumn("share", F.col("n_stopwords") / F.col("n_tokens"))


# ---------------------------------------------------------------- label counts


def reviews_per_category(reviews: DataFrame) -> DataFrame:
    """Review rows with an id per category value as stored (null its own group), largest first.

    Columns: ``category, cnt``; ordered by cnt descending, then category (null first).
    """
    return count_ids(reviews, ["category"]).orderBy(F.desc("cnt"), F.asc_nulls_first("category"))


def reviews_per_aspect(reviews: DataFrame) -> DataFrame:
    """Review rows with an id per aspect value as stored (null its own group). Columns: ``aspect, cnt``."""
    return count_ids(reviews, ["aspect"])


def aspect_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Review rows with an id per (category, aspect, sentiment). Columns: ``category, aspect, sentiment, cnt``."""
    return count_ids(reviews, ["category", "aspect", "sentiment"])


def aspect_line(sentiment: str) -> Column:
    """'Aspect: {aspect} | Number of {sentiment} comments: {cnt}'; null when the aspect is null."""
    return F.concat(
        F.lit("Aspect: "), F.col("aspect"), F.lit(f" | Number of {sentiment} comments: "), F.col("cnt").cast("string")
    )


def top_aspect(reviews: DataFrame, sentiment: str) -> DataFrame:
    """Aspect(s) with the most rows of one exact sentiment label, all ties kept, with a display line.

    Columns: ``aspect, cnt, line``. No row when no review has the label.
    """
    counts = count_ids(reviews.where(F.col("sentiment") == F.lit(sentiment)), ["aspect"])
    return rows_at_max(counts, "cnt").select("aspect", "cnt", aspect_line(sentiment).alias("line"))


def top_positive_aspect(reviews: DataFrame) -> DataFrame:
    """Aspect(s) with the most positive review rows. Columns: ``aspect, cnt, line``."""
    return top_aspect(reviews, POSITIVE)


def top_negative_aspect(reviews: DataFrame) -> DataFrame:
    """Aspect(s) with the most negative review rows. Columns: ``aspect, cnt, line``."""
    return top_aspect(reviews, NEGATIVE)


# ---------------------------------------------------------------- word polarity


def word_polarity_lexicon(
    tokens: DataFrame, k: int = TOP_K, prior_strength: float = 500.0, min_count: int = 1
) -> DataFrame:
    """Per category, the k words most typical of positive and of negative reviews.

    Each word gets the z-score of its log-odds ratio between positive and
    negative token rows of the category, with an informative Dirichlet prior
    proportional to the word's share of all counted tokens (Monroe, Colaresi
    and Quinn, 2008). The prior keeps rare words from topping the list on a
    handful of occurrences. Only exact 'positive' and 'negative' labels count;
    words with fewer than ``min_count`` such rows in the category are skipped.
    Every count derives from one aggregation of tokens per (category, word),
    materialized once so the tokens are computed a single time.

    Columns: ``category, polarity, rank, word, z_score, n_positive, n_negative``;
    polarity is 'positive' (highest z first) or 'negative' (lowest z first).
    """
    sentiment = F.col("sentiment")
    per_word = materialize(
        _counted_tokens(tokens)
        .groupBy("category", "word")
        .agg(
            F.count(F.when(sentiment == POSITIVE, 1)).alias("n_positive"),
            F.count(F.when(sentiment == NEGATIVE, 1)).alias("n_negative"),
            F.count(F.lit(1)).alias("n_in_category"),
        )
    )
    per_category = per_word.groupBy("category").agg(
        F.sum("n_positive").alias("total_positive"), F.sum("n_negative").alias("total_negative")
    )
    overall = per_word.groupBy("word").agg(F.sum("n_in_category").alias("n_word"))
    n_all = per_word.agg(F.sum("n_in_category")).scalar()
    per_word = per_word.where(
        (F.col("n_positive") + F.col("n_negative") >= F.lit(max(min_count, 1)))
    )
    alpha_w = F.lit(prior_strength) * F.col("n_word") / n_all
    a0 = F.lit(prior_strength)

    def log_odds(y: str, n: str) -> Column:
        return F.log((F.col(y) + alpha_w) / (F.col(n) + a0 - F.col(y) - alpha_w))

    # A null category is a group of its own, so its totals join null-safely.
    totals = per_category.withColumnRenamed("category", "_category")
    scored = (
        per_word.join(totals, per_word["category"].eqNullSafe(totals["_category"]), "left")
        .drop("_category")
        .join(overall, "word")
        .withColumn(
            "z_score",
            (log_odds("n_positive", "total_positive") - log_odds("n_negative", "total_negative"))
            / F.sqrt(1 / (F.col("n_positive") + alpha_w) + 1 / (F.col("n_negative") + alpha_w)),
        )
    )
    columns = ["category", "polarity", "rank", "word", "z_score", "n_positive", "n_negative"]
    top = top_k_per_group(
        scored.where("z_score > 0").withColumn("polarity", F.lit(POSITIVE)), ["category"], [F.desc("z_score"), F.asc("word")], k, "rank"
    )
    bottom = top_k_per_group(
        scored.where("z_score < 0").withColumn("polarity", F.lit(NEGATIVE)), ["category"], [F.asc("z_score"), F.asc("word")], k, "rank"
    )
    return top.select(*columns).unionByName(bottom.select(*columns))


# ---------------------------------------------------------------- estimates


def approx_frequent_words(tokens: DataFrame, more_than: int = FREQUENT_MORE_THAN) -> DataFrame:
    """Words above the count threshold with an estimated count, for callers that accept estimates.

    The estimate is the exact count: with an absolute threshold the set of
    qualifying words grows with the data, so a sketch would need a pass over
    every distinct word anyway, and the exact count is already a single
    shuffle after map-side combining. Columns: ``word, est_cnt``.
    """
    exact = frequent_words(_counted_tokens(tokens), more_than)
    return exact.select("word", F.col("cnt").cast("double").alias("est_cnt"))


def approx_top_category_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent words per category with estimated frequencies (exact, see above).

    Columns: ``category, word, est_freq``.
    """
    return top_category_words(tokens, k).select("category", "word", F.col("freq").cast("double").alias("est_freq"))


def distinctive_category_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k words most relevant to each category by tf-idf, taking each category's tokens as one document.

    tf is the word's share of the category's counted tokens; idf is
    ``ln(categories / categories using the word)``, so words common to every
    category score 0 and frequent words peculiar to a category rise. Ties go
    to the word in binary order. Columns: ``category, word, freq, tf_idf``.
    """
    freq = materialize(_word_freq(tokens, ["category"]))
    per_category = freq.groupBy("category").agg(F.sum("freq").alias("_total"))
    spread = freq.groupBy("word").agg(F.count(F.lit(1)).alias("_categories"))
    n_categories = per_category.agg(F.count(F.lit(1))).scalar()
    totals = per_category.withColumnRenamed("category", "_category")
    scored = (
        freq.join(totals, freq["category"].eqNullSafe(totals["_category"]))
        .drop("_category")
        .join(spread, "word")
        .withColumn("tf_idf", F.col("freq") / F.col("_total") * F.log(n_categories / F.col("_categories")))
    )
    top = top_k_per_group(scored, ["category"], [F.desc("tf_idf"), F.asc("word")], k)
    return top.select("category", "word", "freq", "tf_idf")


def with_kept_tokens(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Every review row with ``tokens``, its words that are no stopwords, in no particular order.

    Each row is filtered where it is, so no text is shuffled. The list may have any length: one too long to send to every task is
    joined to the words, as in :func:`review_tokens`, and each row's words are then collected again.
    """
    entries = stopwords.where(F.col("sw").isNotNull()).select("sw").distinct().limit(SENT_STOPWORDS + 1).collect()
    if len(entries) <= SENT_STOPWORDS:
        words = reviews.withColumn("_words", F.coalesce(word_tokens("comment"), F.array().cast("array<string>")))
        remover = StopWordsRemover(inputCol="_words", outputCol="tokens", stopWords=[e.sw for e in entries], caseSensitive=True)
        return remover.transform(words).drop("_words")
    rows = reviews.select(F.struct(*reviews.columns).alias("_review"), F.monotonically_increasing_id().alias("_row"))
    words = rows.select("_row", "_review", F.explode_outer(word_tokens("_review.comment")).alias("word"))
    listed = bounded_broadcast(stopwords.select(F.col("sw").alias("word")).distinct().withColumn("_listed", F.lit(True)))
    kept = F.collect_list(F.when(F.col("_listed").isNull(), F.col("word")))
    grouped = words.join(listed, "word", "left").groupBy("_row").agg(F.first("_review").alias("_review"), kept.alias("tokens"))
    return grouped.select("_review.*", "tokens")


def review_length_stats(reviews: DataFrame, stopwords: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (category, sentiment), how many kept tokens a review row has: rows, mean and quartiles.

    Shows whether a few long reviews dominate the word counts. Tokens are
    those of :func:`review_tokens`, counted per row; rows without an id are left out, rows with no kept token
    count as 0. Quartiles come from ``percentile_approx`` (rank error at most
    ``1 / accuracy``), a mergeable sketch aggregated on each map task, so a
    large group never gathers in one task.
    Columns: ``category, sentiment, n_rows, mean_tokens, q1_tokens, median_tokens, q3_tokens, max_tokens``.
    """
    kept = with_kept_tokens(reviews.where(F.col("id").isNotNull()), stopwords)
    lengths = kept.select("category", "sentiment", F.size("tokens").alias("n_tokens"))
    quartiles = F.percentile_approx("n_tokens", [0.25, 0.5, 0.75], accuracy)
    stats = lengths.groupBy("category", "sentiment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("n_tokens").alias("mean_tokens"),
        quartiles.alias("_q"),
        F.max("n_tokens").alias("max_tokens"),
    )
    return stats.select(
        "category",
        "sentiment",
        "n_rows",
        "mean_tokens",
        F.col("_q")[0].alias("q1_tokens"),
        F.col("_q")[1].alias("median_tokens"),
        F.col("_q")[2].alias("q3_tokens"),
        "max_tokens",
    )
