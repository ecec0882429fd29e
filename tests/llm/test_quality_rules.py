"""Text measures against a plain count, the estimated accuracies against known ones, and verdicts against quality labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ratelens.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), len(set(zip(words, words[1:] + [None])))


def test_measures_of_odd_texts(spark):
    # Made-up texts for the test.
    rng = random.Random(3)
    few = [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(60)]
    texts = [
        None, "", " \n\t ", "one", "\n\n a \n\n a\n a ", "né à 💡 <b> #1", "a b c d e f g h " * 2, "x " * 9, "a b c d e f g h i j k l " * 3 + "end", "\x0b\x0ca\r\n",
        "word " * 200_000 + "last", "y" * 300_000, *few,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_word_pairs"]
    found = {r[0]: tuple(r[1:]) for r in Q.text_measures(docs).select("doc.doc_id", *columns).collect()}
    assert found == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_accuracies_are_recovered(spark):
    """Made-up votes by rules of known accuracy, one of which guesses and one of which is mostly wrong."""
    rng = random.Random(5)
    true = {"best": 0.95, "fair": 0.8, "weak": 0.7, "more": 0.85, "guess": 0.5, "wrong": 0.2}
    rows = []
    for _ in range(6000):
        good = rng.choice((-1, 1))
        rows.append(([good * (1 if rng.random() < a else -1) if rng.random() < 0.8 else 0 for a in true.values()], good))
    votes = spark.createDataFrame(rows, "votes array<tinyint>, good int")
    found = Q.learned_accuracies(votes, true)
    for rule, accuracy in true.items():
        assert abs(found[rule] - max(accuracy, 0.5)) < 0.04, (rule, found[rule])
    judged = votes.select(((Q.good_probability(F.col("votes"), found) > 0.5) == (F.col("good") > 0)).cast("int").alias("right"))
    assert judged.agg(F.avg("right")).first()[0] > 0.93


def test_verdicts_agree_with_quality_labels(spark, data_root):
    tables = f"{data_root}/sf0.01"
    verdicts = Q.quality_verdicts(spark, tables)
    rows = verdicts.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    assert verdicts.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words for r in rows if r.base_failed)
    assert not any(r.kept for r in rows if r.base_failed)
    judged = [r for r in rows if not r.base_failed]
    poor = [r.kept for r in judged if r.quality == 0]
    good = [r.kept for r in judged if r.quality == 1]
    assert sum(poor) <= 0.05 * len(poor) and sum(good) >= 0.98 * len(good)


def test_tables_without_rows_and_with_clashing_names(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, good string, n_words string")
    assert Q.judged_texts(empty).count() == 0
    # A made-up row, twice, whose column names are also those of the results.
    docs = spark.createDataFrame([(1, "a b", "x", "y"), (1, "a b", "x", "y"), (None, None, None, None)], empty.schema)
    rows = Q.judged_texts(docs).select("doc.*", F.col("n_words").alias("words"), F.col("good").alias("p")).collect()
    assert sorted((r.doc_id or 0, r.n_words or "", r.words) for r in rows) == [(0, "", 0), (1, "y", 2), (1, "y", 2)]
    assert [r.p for r in rows if r.words == 0] == [0.5]
