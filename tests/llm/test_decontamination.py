"""Benchmark matches against plain window search."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ratelens.llm import decontamination as d


def words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def by_windows(doc, items):
    w = words(doc)
    hit, ids = set(), set()
    for i, text in items:
        t = words(text)
        n = min(13, len(t))
        windows = {tuple(t[k : k + n]) for k in range(len(t) - n + 1)} if t else set()
        for p in range(len(w) - n + 1 if t else 0):
            if tuple(w[p : p + n]) in windows:
                hit |= set(range(p, p + n))
                ids.add(i)
    return len(w), len(hit), sorted(str(i) for i in ids if i is not None)


def found(spark, docs, items):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, n_words int")
    items = spark.createDataFrame(items, "item_id long, text string")
    ids = F.array_sort(F.array_distinct(F.array_compact(F.col("matches.item_id"))))
    rows = d.benchmark_matches(docs, items).select("doc.doc_id", "n_words", "n_hit", ids.alias("ids")).collect()
    return [(r.n_words, r.n_hit, r.ids) for r in sorted(rows, key=lambda r: r.doc_id)]


@pytest.mark.parametrize("pass_chars", [1 << 25, 300])
def test_hits_match_window_search(spark, monkeypatch, pass_chars):
    monkeypatch.setattr(d, "PASS_CHARS", pass_chars)
    rng = random.Random(2)
    text = lambda n, size=40: " ".join(f"w{rng.randrange(size)}" for _ in range(n))
    items = [(i, text(rng.choice([2, 5, 12, 13, 14, 30]), 12)) for i in range(20)] + [(50, None), (51, ""), (None, text(13)), (3, text(20))]
    docs = [None, "", "...", text(3), text(4000, 3)]
    for _ in range(40):
        parts = [text(rng.randrange(20))]
        for _ in range(rng.randrange(4)):
            t = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(len(t) + 1)
            parts += [", ".join(t[cut // 2 :]).upper(), text(rng.randrange(9))]
        docs.append(" ".join(parts))
    docs += docs[:8]
    assert found(spark, docs, items) == [by_windows(t, items) for t in docs]


def test_longest_matches_have_their_places(spark):
    item = " ".join(f"i{n}" for n in range(40))
    doc = "a b " + " ".join(f"i{n}" for n in range(5, 25)) + " c " + " ".join(f"i{n}" for n in range(40))
    docs = spark.createDataFrame([(doc,)], "text string")
    rows = d.benchmark_matches(docs, spark.createDataFrame([("x", item)], "item_id string, text string")).first()
    assert [tuple(m) for m in rows.matches] == [("x", 5, 2, 20), ("x", 0, 23, 40)]


def test_contaminated_documents_go(spark):
    item = " ".join(f"i{n}" for n in range(13))
    texts = [item + " x" * 247, item + " x" * 248, None, ""]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, doc string")
    kept = d.decontaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.decontaminated(docs, none).count() == 4
    assert d.decontaminated(docs.limit(0), none).count() == 0
