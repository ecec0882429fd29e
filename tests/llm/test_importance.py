"""Importance resampling against a plain version of the whole rule, and the selection against sorting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ratelens.llm import importance as I

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranks(docs, target, percent=10, min_words=20, buckets=10_000):
    def features(text):
        return [zlib.crc32(w.encode()) % buckets for w in WORD.findall((text or "").translate(LOWER))]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([text for _, text in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in s}
    rows = []
    for doc_id, text in docs:
        words = features(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in words)
        rows.append((doc_id, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    return rows, order[: len(order) * percent // 100]


def check(found, docs, target, **options):
    rows, drawn = plain_ranks(docs, target, **options)
    assert sorted(map(str, (r[:4] for r in found))) == sorted(map(str, rows))
    assert [r[:4] for r in sorted((r for r in found if r[4]), key=lambda r: r[4])] == drawn
    assert sorted(r[4] for r in found if r[4]) == list(range(1, len(drawn) + 1))


def test_all_documents_as_by_the_plain_rule(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = [tuple(r) for r in I.benchmark_like_documents(spark, tables).collect()]
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    check(found, docs, [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()])


def test_odd_rows(spark):
    # Made-up texts for the test: long words, other alphabets, marks only, repeated rows and ids.
    texts = [None, "", "...", "A a É é", "x" * 3_000_000 + " end", "w" * 47 + " " + "W" * 48 + " " + "w" * 49, "tail", "head " * 400_000, "one two " * 12, "one two " * 12]
    docs = [(i if i < 9 else 8, t) for i, t in enumerate(texts)] + [(None, "null id " * 15)]
    frame = spark.createDataFrame([(*d, "own", "own") for d in docs], "doc_id long, text string, weight string, rank string").repartition(3)
    target = spark.createDataFrame([("One two",), (None,)], "text string")
    ranks = I.importance_ranks(frame, target, percent=60, min_words=2)
    found = [(r.doc.doc_id, *r[1:]) for r in ranks.collect()]
    check(found, docs, ["One two", None], percent=60, min_words=2)
    assert all(r.doc.weight == r.doc["rank"] == "own" for r in ranks.collect())
    empty = frame.limit(0)
    assert I.importance_ranks(empty, target).count() == 0
    assert I.importance_ranks(frame, target.limit(0), percent=100, min_words=0).where("rank is null").count() == 0


@pytest.mark.parametrize("place", [0, 1, 4999, 14_000, 29_999])
def test_selection_equals_sorting(spark, place, monkeypatch):
    monkeypatch.setattr(I, "FEW_KEYS", 50)
    rng = random.Random(place)
    rows = [(rng.choice((-5, 0, rng.randrange(-1000, 1000))), i // 3, i) for i in range(30_000)]
    keys = spark.createDataFrame(rows, "a long, b long, c long").repartition(7, "a")
    assert I.key_at(keys, place) == sorted(rows)[place]
