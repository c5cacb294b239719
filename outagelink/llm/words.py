"""Hashes of words and word shingles for whole Arrow batches of texts.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  All hashes are 64 bits wide
and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_AT_ONCE = 1 << 20
_rng = np.random.default_rng(20)
_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODE[65:91] = _CODE[97:123]
_CODE[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty) and each text's start, with the end as last."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), starts


def _hash_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[(starts > 0) & (starts < len(data))]
    first[edges] = inside[edges]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    begins = np.zeros(len(data), np.int32)
    begins[at] = at
    place = np.arange(len(data), dtype=np.int32) - np.maximum.accumulate(begins)
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
    words = np.add.reduceat(_CODE[data] * powers[place], at)
    return mix(words), np.searchsorted(at, starts)


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word hashes, word starts of each text and the end)
    for runs of texts of about a megabyte; a longer text comes alone and whole."""
    data, starts = text_bytes(texts)
    i, n = 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BYTES_AT_ONCE, "right")) - 1)
        yield i, *_hash_words(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
        i = j


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter, none if it is empty."""
    width = min(size, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    total = np.full(n, np.uint64(width))
    for k in range(width):
        total += words[k : k + n] * _PLACE[k % 64]
    return mix(total)
