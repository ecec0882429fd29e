"""Context limits against counts by hand, and encoded lengths against byte counts."""

import os

from ratelens.llm import token_counts


def test_every_limit_matches_plain_sums(spark):
    lengths = [0, 0, 3, 3, 3, 1023, 1024, 1025, 5000, 5000, 70000]
    rows = token_counts.context_limits(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        longer = [n for n in lengths if n > r.context_limit]
        assert r.n_docs == lengths.count(r.context_limit)
        assert (r.longer_docs, r.longer_tokens) == (len(longer), sum(longer))
        assert r.kept_tokens == sum(min(n, r.context_limit) for n in lengths) and r.total_tokens == sum(lengths)
        assert abs(r.quantile - (1 - len(longer) / len(lengths))) < 1e-12


def test_no_documents(spark):
    assert token_counts.context_limits(spark.createDataFrame([], "n_tokens long")).collect() == []


def test_encoded_lengths_of_odd_texts(spark, scratch):
    texts = [None, "", "hello world", "漢字 é\n\n", "<|endoftext|>", "a" * 200_000, " " * 200_000]
    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, n_tokens int").coalesce(1)
    # A vocabulary made up for the test: every byte, and one merge.
    import base64

    path = os.path.join(scratch, "ranks")
    tokens = [bytes([b]) for b in range(256)] + [b"ll"]
    with open(path, "w") as f:
        f.writelines(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens))
    out = [r.n_tokens for r in token_counts.encoded_lengths(docs, path).collect()]
    assert out == [0 if t is None else len(t.encode()) - t.count("ll") for t in texts]


def test_long_gaps_count_as_when_encoded_with_their_text(monkeypatch):
    """A made-up vocabulary with tokens of several spaces; texts with gaps of every kind."""
    import base64
    import random
    import re

    tokens = [bytes([b]) for b in range(256)] + [b"  ", b"    ", b" a", b"\n\n", b" \n", b"ab"]
    ranks = b"".join(base64.b64encode(t) + f" {i}\n".encode() for i, t in enumerate(tokens))
    rng = random.Random(1)
    texts = ["".join(rng.choice((" ", " ", "\n", "\t", "a", "b", "'s", "7", "\u3000", "!")) for _ in range(rng.randrange(40))) for _ in range(3000)]
    whole = [token_counts._token_counter(ranks)(t) for t in texts]
    monkeypatch.setattr(token_counts, "LONG_GAP", re.compile(token_counts.LONG_GAP.pattern.replace("1000", "3")))
    assert [token_counts._token_counter(ranks)(t) for t in texts] == whole
    assert token_counts._token_counter(ranks)(" " * 2_000_000 + "a") == 500_000 - 1 + 2 + 1
