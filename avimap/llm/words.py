"""Words and word shingles of whole Arrow columns, as 64-bit hashes.

All functions work on the byte buffers of an Arrow string column at once, so
a batch of documents costs a handful of numpy passes and no Python loop per
word.  A null text counts as an empty one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SEED = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_FIRST_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Word hashes of a batch; text i has the words ``first[i]:first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(32))) * _MULTIPLIER
    h = (h ^ (h >> np.uint64(32))) * _MULTIPLIER
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets into them."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every text."""
    inside = ~separators[data]
    full = offsets[:-1] < offsets[1:]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    at = offsets[:-1][full]
    starts[at] = inside[at]
    ends[:-1] &= ~inside[1:]
    at = offsets[1:][full] - 1
    ends[at] = inside[at]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    return np.diff(word_spans(*text_bytes(texts))[2])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the bytes of every span ``start[i]:end[i]`` of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = end - start
    hashes = mix(eights[start] & _FIRST_BYTES[np.minimum(left, 8)] ^ _SEED)
    longer = np.flatnonzero(left > 8)
    at = 8
    while longer.size:
        rest = np.minimum(left[longer] - at, 8)
        chunk = eights[start[longer] + at] & _FIRST_BYTES[rest]
        hashes[longer] = mix(hashes[longer] * _MULTIPLIER + chunk)
        at += 8
        longer = longer[left[longer] > at]
    return mix(hashes + left.astype(np.uint64))


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Hash every word of every text, with A-Z taken as a-z."""
    data, offsets = text_bytes(texts)
    start, end, first = word_spans(data, offsets, separators)
    return Words(first, span_hashes(_LOWER[data], start, end))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` words in a row from every position that has so many after it."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, _SEED + np.uint64(size))
    for k in range(size):
        out = (out ^ (out >> np.uint64(29))) * _MULTIPLIER + hashes[k : k + n]
    return mix(out)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer than ``size`` words has its whole sequence as its only
    shingle; one without words has none.
    """
    every = runs(words.hashes, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(every[a : b - size + 1])
            keep = np.empty(len(found), bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        else:
            sets.append(runs(words.hashes[a:b], b - a) if b > a else every[:0])
    return sets
