"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes that are no separators; all separators are
ASCII, so words of UTF-8 text never split a character. A-Z count as a-z.
Texts are read in pieces of bounded size that end between words, so the
working memory does not grow with a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
PIECE_BYTES = 1 << 18


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# Words end at white space only.
WHITE_SPACE = _separators((0x09, 0x0D), (0x20, 0x20))
# Words are digits, letters and everything beyond ASCII; A-Z count as letters.
PUNCTUATION = _separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64))
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE_BYTES), base, dtype=U64)
        table[0] = 1
        table = np.cumprod(table, dtype=U64)
        if len(table) <= 4 * PIECE_BYTES:
            _powers[base] = table
    return table[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def in_parts(batches: Iterator[pa.RecordBatch], text_of=lambda batch: batch.column("text"), limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into rows with about ``limit`` bytes of text, so that long texts don't add up in memory."""
    for batch in batches:
        at = text_bytes(text_of(batch))[1]
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(at, at[low] + limit, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def hashed_words(texts: pa.Array, separators: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)``: text ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``, in order.

    A null text has no words. With ``prefixes``, ``hashes`` has a row for the whole words and one for each
    number of leading bytes.
    """
    data, at = text_bytes(texts)
    found, starts_at = [], []
    low = 0
    while low < len(data):
        high = min(low + PIECE_BYTES, len(data))
        while high < len(data):  # end the piece after its last separator, or take in a longer word
            gaps = np.flatnonzero(separators[data[low:high]])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
                break
            high = min(low + 2 * (high - low), len(data))
        piece = data[low:high]
        inside = ~separators[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        borders = at[np.searchsorted(at, low, "left") : np.searchsorted(at, high, "left")] - low
        first[borders] = inside[borders]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        before = borders[borders > 0] - 1
        last[before] = inside[before]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(piece) + 1, dtype=U64)
        np.cumsum(_BYTE_VALUES[piece] * _power_table(_BASE, len(piece)), out=sums[1:])
        ends = np.stack([end, *[np.minimum(end, start + n) for n in prefixes]]) if prefixes else end
        found.append(mix((sums[ends] - sums[start]) * _power_table(_BASE_INVERSE, len(piece) + 1)[start]))
        starts_at.append(start + low)
        low = high
    if not found:
        return np.zeros((1 + len(prefixes), 0) if prefixes else 0, U64), np.zeros(len(at), np.int64)
    return np.concatenate(found, axis=-1), np.searchsorted(np.concatenate(starts_at), at, "left")


def hashed_runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, for the positions that have as many."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, U64)
    total = np.full(count, n, dtype=U64)
    for j in range(n):
        total = total * U64(_BASE) + words[j : j + count]
    return mix(total)


def word_sets(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text, ascending, with offsets as in :func:`hashed_words`.

    A text of fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    lengths = np.diff(offsets)
    runs = hashed_runs(words, n)
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    out = np.empty(at[-1], dtype=U64)
    for i in np.flatnonzero(counts):
        low, high = at[i], at[i + 1]
        if lengths[i] >= n:
            out[low:high] = runs[offsets[i] : offsets[i] + high - low]
            out[low:high].sort()
        else:
            out[low] = hashed_runs(words[offsets[i] : offsets[i + 1]], int(lengths[i]))[0]
    keep = np.ones(len(out), dtype=bool)
    keep[1:] = out[1:] != out[:-1]
    keep[at[:-1][counts > 0]] = True
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[at]
