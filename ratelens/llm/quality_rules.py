"""Judging text quality by rules that vote, weighed by how reliable each turns out to be.

Every rule looks at one measure of a text and votes that the text is good, votes that it is poor, or abstains. No rule can
reject a text alone and no labels are needed: expectation-maximisation finds, from how the votes on all texts agree, how
often each rule is right. Weighed by that, a text's votes give the probability that it is good.
Only the counts of equal vote patterns enter the estimate, so it costs the same for any number of texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.stored import stored
from ratelens.operators.reuse import materialize
from ratelens.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOL = "[#*$%&|<>]"
SENTENCE_END = r"[.!?](?![^\x20\x09-\x0D])"
# A word of letters, with at most one mark behind it.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++[\p{Po}]?(?![^\x20\x09-\x0D])"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def _once(name: str, value: Column) -> Column:
    """``value`` from a one-row explode, so that later uses read it instead of computing it again."""
    return F.explode(F.array(value)).alias(name)


def _per_word(count: str) -> Column:
    return F.try_divide(F.col(count), F.col("n_words"))


class Rule(NamedTuple):
    """Votes poor where ``poor`` holds, else good where ``good`` is given and holds; otherwise it abstains. A null counts as not holding."""

    poor: Column
    good: Column | None = None


def default_rules() -> dict[str, Rule]:
    """Rules on the measures of :func:`text_measures`.

    Most look for one fault and abstain where they don't find it; two say what good prose looks like. A text without words gets only abstentions.
    """
    plain, ends, pairs = _per_word("n_plain_words"), _per_word("n_sentence_ends"), _per_word("n_word_pairs")
    chars = _per_word("word_chars")
    return {
        "plain words": Rule(plain < 0.6, (plain > 0.85) & (pairs > 0.5)),
        "sentences": Rule((ends < 0.01) | (ends > 0.4), ends.between(0.03, 0.25)),
        "length": Rule(F.col("n_words").between(1, MIN_WORDS - 1)),
        "word length": Rule((chars < 3) | (chars > 12)),
        "symbols": Rule(_per_word("n_symbols") > 0.1),
        "capitals": Rule(F.try_divide("n_capitals", "word_chars") > 0.4),
        "repeated lines": Rule(F.try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated passages": Rule(_per_word("n_repeat_words") > 0.2),
        "repeated word pairs": Rule(pairs < 0.5),
    }


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more; ``windows`` holds a hash for each start."""
    placed = F.transform(windows, lambda x, i: F.named_struct(F.lit("hash"), x, F.lit("at"), i))

    def twice(placed: Column) -> Column:
        same = lambda x, i: F.get(placed, i)["hash"].eqNullSafe(x["hash"])
        found = F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    # A transform over one element binds an array that is read more than once.
    starts = F.transform(F.array(F.sort_array(placed)), twice)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.get(F.transform(starts, covered), F.lit(0))).otherwise(0)


def _joined(hashes: Column, step: int) -> Column:
    """Hash of each element and the one ``step`` places on."""
    later = F.slice(hashes, F.lit(step + 1), F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc`` (the columns of ``docs`` but ``text``) and counts over each whole text; a null text counts as empty.

    ``n_words``: runs without white space. ``word_chars``: their characters. ``n_symbols``, ``n_capitals``: such characters.
    ``n_sentence_ends``: words that end in a full stop, question or exclamation mark. ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier one. ``n_repeat_words``: words in eight-word windows that the text holds twice or
    more, the first included. ``n_plain_words``: words of letters with at most one mark behind. ``n_word_pairs``: different pairs of neighbouring words.
    """
    kept = [docs[c].alias(c) for c in docs.columns if c != "text"]
    doc = F.struct(*kept) if kept else F.struct(F.lit(None).alias("none"))
    rows = docs.select(doc.alias("doc"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = rows.select("doc", "text", _once("lines", lines)).select(
        "doc",
        F.regexp_count("text", F.lit(SYMBOL)).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit(SENTENCE_END)).alias("n_sentence_ends"),
        F.regexp_count("text", F.lit(PLAIN_WORD)).alias("n_plain_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _once("words", words),
    )
    # Eight words are hashed as two fours, each of two pairs.
    counted = counted.select("*", _once("pairs", _joined(F.col("words"), 1))).select("*", _once("fours", _joined(F.col("pairs"), 2)))
    starts = F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0))
    counted = counted.select("*", _once("windows", F.slice(_joined(F.col("fours"), 4), F.lit(1), starts)))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_capitals": F.col("n_capitals"),
        "n_sentence_ends": F.col("n_sentence_ends"),
        "n_plain_words": F.col("n_plain_words"),
        "n_lines": F.col("n_lines"),
        "n_dup_lines": F.col("n_dup_lines"),
        "n_repeat_words": _repeated_words(F.col("windows")),
        "n_word_pairs": F.size(F.array_distinct("pairs")),
    }
    return counted.select("doc", *[c.cast("long").alias(n) for n, c in counts.items()])


def rule_votes(rules: Mapping[str, Rule]) -> Column:
    """Array with the vote of each rule on a row of measures: -1 for poor, 1 for good, 0 for none."""
    def vote(rule: Rule) -> Column:
        found = F.when(rule.poor, -1)
        return (found if rule.good is None else found.when(rule.good, 1)).otherwise(0).cast("tinyint")

    return F.array(*[vote(rule) for rule in rules.values()])


def good_probability(votes: Column, accuracies: Mapping[str, float], good_share: float = 0.5) -> Column:
    """Probability that a text with these votes is good, if ``good_share`` of all texts were good before any vote."""
    odds = [F.get(votes, F.lit(i)) * F.lit(math.log(a / (1 - a))) for i, a in enumerate(accuracies.values())]
    return F.lit(1.0) / (1 + F.exp(-sum(odds, F.lit(math.log(good_share / (1 - good_share))))))


def learned_accuracies(
    votes: DataFrame, rules: Iterable[str], start: float = 0.8, rounds: int = 50, tolerance: float = 1e-3
) -> dict[str, float]:
    """How often each rule's votes are right, estimated by expectation-maximisation from the ``votes`` of all rows.

    Each round judges every vote pattern by the accuracies so far and then counts how often each rule agrees with the judgements. Ten votes
    of accuracy ``start`` are added to each rule's own, so a rule that hardly votes keeps about that. A rule found wrong more often
    than right gets 0.5, which silences it.
    """
    accuracies = dict.fromkeys(rules, start)
    # A row for each pattern that occurs, at most 3 ** len(accuracies), however many texts there are.
    patterns = materialize(votes.groupBy("votes").agg(F.count(F.lit(1)).cast("double").alias("n")).coalesce(1))
    for _ in range(rounds):
        judged = patterns.withColumn("good", good_probability(F.col("votes"), accuracies))
        estimates = []
        for i in range(len(accuracies)):
            vote = F.get("votes", F.lit(i))
            right = F.when(vote > 0, F.col("good")).when(vote < 0, 1 - F.col("good"))
            cast = F.when(vote != 0, F.col("n"))
            estimates.append((F.coalesce(F.sum(F.col("n") * right), F.lit(0.0)) + 10 * start) / (F.coalesce(F.sum(cast), F.lit(0.0)) + 10))
        found = dict(zip(accuracies, (min(max(a, 0.5), 0.9999) for a in judged.agg(F.array(*estimates)).first()[0])))
        change = max(abs(found[r] - accuracies[r]) for r in found)
        accuracies = found
        if change < tolerance:
            break
    return accuracies


def judged_texts(docs: DataFrame, rules: Mapping[str, Rule] | None = None) -> DataFrame:
    """The rows of :func:`text_measures` with ``votes`` and ``good``, the probability that the text is good.

    The rules are weighed by the votes of all rows of ``docs``. Null and empty texts have no words, get no votes and are as likely good as
    not; repeated rows are judged alike, and each of them counts; an empty table gives no rows. Only measures, not texts, are stored between the two steps.
    """
    rules = default_rules() if rules is None else rules
    measures = stored(text_measures(docs).withColumn("votes", rule_votes(rules)), "text-measures")
    return measures.withColumn("good", good_probability(F.col("votes"), learned_accuracies(measures.select("votes"), rules)))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of all ``documents`` to keep: those long enough, not repeating themselves too much, and probably good by the rules' votes."""
    judged = judged_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), F.col("good").alias("good_probability"),
    )
