"""Word hashing against regular expressions."""

import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelens.llm import words

SPLITS = {"white space": (words.WHITE_SPACE, rb"[^\x20\x09-\x0D]+"), "punctuation": (words.PUNCTUATION, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")}


def lower(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def by_regex(texts, pattern):
    return [re.findall(pattern, lower(t or "").encode()) for t in texts]


@pytest.mark.parametrize("kind", SPLITS)
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="aAbÉ é\n\t.,1\x00\x85漢", max_size=30)), max_size=8))
@settings(max_examples=150, deadline=None)
def test_words_match_the_regular_expression(kind, texts):
    table, pattern = SPLITS[kind]
    hashes, at = words.hashed_words(pa.array(texts, pa.string()), table)
    expected = by_regex(texts, pattern)
    assert np.diff(at).tolist() == [len(e) for e in expected]
    flat = [w for e in expected for w in e]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_long_texts_and_words_cross_pieces(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 16)
    monkeypatch.setattr(words, "_powers", {})
    texts = ["ab cd " * 20, None, "x" * 100, "x" * 100 + " ab", "", "cd"]
    hashes, at = words.hashed_words(pa.array(texts), words.WHITE_SPACE)
    assert np.diff(at).tolist() == [40, 0, 1, 2, 0, 1]
    assert hashes[0] == hashes[2] == hashes[at[4] - 1] and hashes[at[2]] == hashes[at[3]] and hashes[1] == hashes[-1]


@given(texts=st.lists(st.text(alphabet="ab ", max_size=40), min_size=1, max_size=6), n=st.integers(1, 5))
@settings(max_examples=100, deadline=None)
def test_word_sets_have_the_sizes_of_shingle_sets(texts, n):
    hashes, at = words.hashed_words(pa.array(texts), words.WHITE_SPACE)
    sets, offsets = words.word_sets(hashes, at, n)
    shingles = []
    for t in texts:
        w = t.split()
        shingles.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    for i, a in enumerate(shingles):
        mine = set(sets[offsets[i] : offsets[i + 1]].tolist())
        assert len(mine) == offsets[i + 1] - offsets[i] == len(a)
        for j, b in enumerate(shingles):
            assert len(mine & set(sets[offsets[j] : offsets[j + 1]].tolist())) == len(a & b)
