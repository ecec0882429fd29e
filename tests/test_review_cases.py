"""Review analyses on small hand-built tables: stopwords, thresholds, null ids, ties and top-k plans."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from ratelens.plans import quality as Q
from ratelens.plans import reviews as V

REVIEWS = "id bigint, comment string, category string, aspect string, sentiment string"


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_stopwords_removed_or_multiplied(spark):
    # Made-up review and stopword list for the test.
    reviews = spark.createDataFrame([(1, "The room", "GENERAL", "ROOMS", "positive")], REVIEWS)
    stopwords = spark.createDataFrame([("the",), ("the",), ("of the",), ("Room",)], "sw string")
    compat = sorted(r["word"] for r in V.review_tokens_compat(reviews, stopwords).collect())
    spec = sorted(r["word"] for r in V.review_tokens(reviews, stopwords).collect())
    assert compat == ["room", "the", "the"]
    assert spec == ["room"]


def test_frequent_words_is_strict(spark):
    comments = [("alpha " * 501).strip(), ("beta " * 500).strip()]
    reviews = spark.createDataFrame([(i, c, "G", "A", "positive") for i, c in enumerate(comments)], REVIEWS)
    tokens = V.review_tokens(reviews, spark.createDataFrame([("x",)], "sw string"))
    assert [(r["word"], r["cnt"]) for r in V.frequent_words(tokens).collect()] == [("alpha", 501)]


def test_counts_skip_null_ids(spark):
    reviews = spark.createDataFrame(
        [(1, "a", "C", "HOTEL", "positive"), (None, "b", "C", "HOTEL", "positive"), (2, "c", "C", "HOTEL", "negative"),
         (None, "d", "C", "ROOMS", "positive")],
        REVIEWS,
    )
    got = {r["aspect"]: r["cnt"] for r in V.reviews_per_aspect(reviews).collect()}
    assert got == {"HOTEL": 2, "ROOMS": 0}


def test_top_aspect_keeps_ties_and_null_line(spark):
    reviews = spark.createDataFrame(
        [(1, "a", "C", "HOTEL", "positive"), (2, "a", "C", "ROOMS", "positive"), (3, "a", "C", None, "positive"),
         (4, "a", "C", "HOTEL", "Positive")],
        REVIEWS,
    )
    got = {(r["aspect"], r["cnt"], r["line"]) for r in V.top_positive_aspect(reviews).collect()}
    assert got == {("HOTEL", 1, "Aspect: HOTEL | Number of positive comments: 1"),
                   ("ROOMS", 1, "Aspect: ROOMS | Number of positive comments: 1"), (None, 1, None)}
    assert V.top_negative_aspect(reviews).count() == 0


def test_top_words_break_ties_by_word_and_plan_limits_before_shuffle(spark):
    text = "b b c c a a d e f g"
    reviews = spark.createDataFrame([(1, text, "C", "A", "positive"), (2, "z", None, "A", "negative")], REVIEWS)
    tokens = V.review_tokens(reviews, spark.createDataFrame([("x",)], "sw string"))
    top = V.top_category_words(tokens, k=3)
    got = {(r["category"], r["word"], r["freq"]) for r in top.collect()}
    assert got == {("C", "a", 2), ("C", "b", 2), ("C", "c", 2), (None, "z", 1)}
    plan = plan_text(top)
    assert "WindowGroupLimit" in plan and "Python" not in plan


def test_top_words_against_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    stopwords = spark.read.parquet(f"{tables}/stopwords.parquet")
    tokens = V.review_tokens(reviews, stopwords).where("id is not null and sentiment = 'negative'")
    counts = Counter((r["category"], r["word"]) for r in tokens.collect())
    expected = {}
    for (cat, word), n in counts.items():
        expected.setdefault(cat, []).append((-n, word))
    expected = {(c, w, -n) for c, items in expected.items() for n, w in sorted(items)[:5]}
    got = {(r["category"], r["word"], r["freq"]) for r in V.top_negative_words(V.review_tokens(reviews, stopwords)).collect()}
    assert got == expected


def test_label_audit_lists_every_problem(spark):
    reviews = spark.createDataFrame(
        [(1, "", "general", "HOTEL ", "Positive"), (1, "", "general", "HOTEL ", "Positive"), (None, None, None, None, None)],
        REVIEWS,
    )
    got = {r["problem"]: r["n_rows"] for r in Q.review_label_audit(reviews).collect()}
    assert got == {"null_id": 1, "null_comment": 1, "empty_comment": 2, "null_category": 1, "odd_category": 2,
                   "null_aspect": 1, "odd_aspect": 2, "null_sentiment": 1, "odd_sentiment": 2, "repeat": 1,
                   "all_rows": 3}


def test_copied_comments_need_two_ids(spark):
    reviews = spark.createDataFrame(
        [(1, "same", "C", "A", "p"), (2, "same", "C", "A", "p"), (2, "same", "D", "A", "p"), (3, "solo", "C", "A", "p"),
         (3, "", "C", "A", "p"), (4, "", "C", "A", "p")],
        REVIEWS,
    )
    assert [(r["comment"], r["n_ids"], r["n_rows"]) for r in Q.copied_comments(reviews).collect()] == [("same", 2, 3)]


def test_polarity_lexicon_orders_by_direction(spark):
    pos = " ".join(["great"] * 30 + ["room"] * 10)
    neg = " ".join(["dirty"] * 30 + ["room"] * 10)
    reviews = spark.createDataFrame([(1, pos, "C", "A", "positive"), (2, neg, "C", "A", "negative")], REVIEWS)
    tokens = V.review_tokens(reviews, spark.createDataFrame([("x",)], "sw string"))
    lex = {(r["polarity"], r["rank"]): r["word"] for r in V.word_polarity_lexicon(tokens, k=3).collect()}
    assert lex[("positive", 1)] == "great" and lex[("negative", 1)] == "dirty"
    # A word as common in both kinds of review is in neither list.
    assert set(lex) == {("positive", 1), ("negative", 1)}


def test_long_stopword_lists(spark):
    stopwords = spark.createDataFrame([(f"x{chr(97 + i % 26)}{'y' * (i // 26)}",) for i in range(20_000 // 26)] + [("the",)], "sw string")
    stopwords = stopwords.union(spark.range(20_000).selectExpr("concat('s', id)"))
    reviews = spark.createDataFrame([(1, "the good the room", "C", "A", "positive"), (2, None, "C", "A", "positive")], REVIEWS)
    row = V.review_length_stats(reviews, stopwords).first()
    assert (row.n_rows, row.mean_tokens, row.max_tokens) == (2, 1.0, 2)


def test_polarity_lexicon_against_brute_force(spark, data_root):
    import math

    tables = f"{data_root}/odd"
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    stopwords = spark.read.parquet(f"{tables}/stopwords.parquet")
    tokens = V.review_tokens(reviews, stopwords)
    rows = [(r["category"], r["sentiment"], r["word"]) for r in tokens.where("id is not null").collect()]
    a0 = 500.0
    n_all = len(rows)
    n_word = Counter(w for _, _, w in rows)
    pos = Counter((c, w) for c, s, w in rows if s == "positive")
    neg = Counter((c, w) for c, s, w in rows if s == "negative")
    tot_pos, tot_neg = Counter(c for c, s, _ in rows if s == "positive"), Counter(c for c, s, _ in rows if s == "negative")
    scores = {}
    for c, w in set(pos) | set(neg):
        alpha = a0 * n_word[w] / n_all
        yp, yn = pos[(c, w)], neg[(c, w)]
        delta = math.log((yp + alpha) / (tot_pos[c] + a0 - yp - alpha)) - math.log((yn + alpha) / (tot_neg[c] + a0 - yn - alpha))
        scores.setdefault(c, []).append((delta / math.sqrt(1 / (yp + alpha) + 1 / (yn + alpha)), w))
    expected = set()
    for c, items in scores.items():
        expected |= {(c, "positive", w) for z, w in sorted(items, key=lambda t: (-t[0], t[1]))[:3] if z > 0}
        expected |= {(c, "negative", w) for z, w in sorted(items, key=lambda t: (t[0], t[1]))[:3] if z < 0}
    got = {(r["category"], r["polarity"], r["word"]) for r in V.word_polarity_lexicon(tokens, k=3).collect()}
    assert got == expected


def test_estimates_meet_their_tolerances(spark, data_root):
    tables = f"{data_root}/sf0.01"
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    stopwords = spark.read.parquet(f"{tables}/stopwords.parquet")
    tokens = V.review_tokens(reviews, stopwords)
    true = Counter(r["word"] for r in tokens.where("id is not null").collect())
    est = {r["word"]: r["est_cnt"] for r in V.approx_frequent_words(tokens).collect()}
    assert {w for w, n in true.items() if n > 505} <= set(est)
    assert all(true[w] > 495 and abs(e - true[w]) <= 0.01 * true[w] for w, e in est.items())
    top = V.approx_top_category_words(tokens).collect()
    freq = Counter((r["category"], r["word"]) for r in tokens.where("id is not null").collect())
    for r in top:
        fifth = sorted((n for (c, _), n in freq.items() if c == r["category"]), reverse=True)[:5][-1]
        assert freq[(r["category"], r["word"])] >= 0.99 * fifth
        assert abs(r["est_freq"] - freq[(r["category"], r["word"])]) <= 0.01 * freq[(r["category"], r["word"])]


def test_distinctive_words_against_brute_force(spark, data_root):
    import math

    tables = f"{data_root}/odd"
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    stopwords = spark.read.parquet(f"{tables}/stopwords.parquet")
    tokens = V.review_tokens(reviews, stopwords)
    freq = Counter((r["category"], r["word"]) for r in tokens.where("id is not null").collect())
    totals, spread = Counter(), Counter()
    for (c, w), n in freq.items():
        totals[c] += n
        spread[w] += 1
    cats = len(totals)
    scores = {}
    for (c, w), n in freq.items():
        scores.setdefault(c, []).append((-(n / totals[c] * math.log(cats / spread[w])), w))
    expected = {(c, w) for c, items in scores.items() for _, w in sorted(items)[:5]}
    got = {(r["category"], r["word"]) for r in V.distinctive_category_words(tokens).collect()}
    assert got == expected


def test_review_length_stats_against_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    stopwords = spark.read.parquet(f"{tables}/stopwords.parquet")
    listed = {r["sw"] for r in stopwords.collect()}
    import regex

    lengths = {}
    for r in reviews.where("id is not null").collect():
        pieces = regex.split(r'[ ",()*]+', (r["comment"] or "").lower()) if r["comment"] is not None else []
        n = sum(1 for w in pieces if w and regex.search(r"\p{L}", w) and not regex.search(r"\p{N}", w) and w not in listed)
        lengths.setdefault((r["category"], r["sentiment"]), []).append(n)
    got = {(r["category"], r["sentiment"]): r for r in V.review_length_stats(reviews, stopwords).collect()}
    assert set(got) == set(lengths)
    for key, values in lengths.items():
        row, ordered = got[key], sorted(values)
        assert row["n_rows"] == len(values) and row["max_tokens"] == ordered[-1]
        assert abs(row["mean_tokens"] - sum(values) / len(values)) < 1e-9
        assert row["q1_tokens"] <= row["median_tokens"] <= row["q3_tokens"]
        assert row["median_tokens"] in ordered[max(0, len(ordered) // 2 - 1): len(ordered) // 2 + 2]


def test_word_results_share_one_token_table(spark, data_root, scratch):
    import os

    from ratelens.jobs import reviews as J

    tables, out = f"{data_root}/sf0.001", os.path.join(scratch, "words")
    J.write_word_results(spark, tables, out)
    for name in ("frequent_words", "top_category_words", "top_positive_words", "top_negative_words"):
        job = getattr(J, name)
        alone = sorted(map(tuple, job(spark, tables).collect()), key=repr)
        assert sorted(map(tuple, job(spark, tables, f"{out}/tokens").collect()), key=repr) == alone, name
        assert spark.read.text(f"{out}/{name}").count() == len(alone), name


def test_token_delimiters_can_be_chosen(spark):
    from ratelens.plans import reviews as V

    reviews = spark.createDataFrame([(1, "Good,clean\troom", "C", "A", "S")], "id long, comment string, category string, aspect string, sentiment string")
    stopwords = spark.createDataFrame([("room",)], "sw string")
    assert [r["word"] for r in V.review_tokens(reviews, stopwords, delimiters=" \t").collect()] == ["good,clean"]


def test_stopwords_are_removed_without_a_shuffle(spark, monkeypatch):
    reviews = spark.createDataFrame([(1, "Phòng sạch, phòng đẹp", "a"), (1, None, "a"), (2, "và 3 Và", None)], "id long, comment string, category string")
    stopwords = spark.createDataFrame([("và",), ("sạch",), ("Phòng",), (None,), ("và",)], "sw string")
    kept = V.with_kept_tokens(reviews, stopwords)
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    listed = lambda df: sorted((r["id"], r["comment"] or "", r["category"] or "", sorted(r["tokens"])) for r in df.collect())
    assert [t for *_, t in listed(kept)] == [[], ["phòng", "phòng", "đẹp"], []]
    monkeypatch.setattr(V, "SENT_STOPWORDS", 1)
    assert listed(V.with_kept_tokens(reviews, stopwords)) == listed(kept)


def test_frequent_words_split_each_stored_line_once(spark, scratch):
    from ratelens.sources.text_files import read_tokens
    from ratelens.sources.tsv import write_tsv

    rows = [(1, "a\tb"), (1, "a\tb"), (2, "c"), (None, "c"), (None, "d"), (3, None), (3, "\\N")]
    tokens = spark.createDataFrame(rows, "id bigint, word string").selectExpr("id", "'x' category", "'y' aspect", "string(null) sentiment", "word")
    write_tsv(tokens, f"{scratch}/tokens")
    stored = read_tokens(spark, f"{scratch}/tokens")
    for table in (tokens, stored):
        assert [tuple(r) for r in V.frequent_words(table, 1).collect()] == [("a\tb", 2)]
        for more_than in (0, -1):
            found = [tuple(r) for r in V.frequent_words(table, more_than).collect()]
            assert found == [("a\tb", 2), (None, 1), ("\\N", 1), ("c", 1)]
    plan = V.frequent_words(stored)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(value") == 1
