"""Running a public tokenizer inside Spark tasks.

The supported vocabularies never join a visible character with a plain space
that follows it, nor a letter with a comma or full stop.  So a text may be cut
in front of every space that a visible character follows, and between a letter
and such a mark: the pieces encode to the same ids one by one.  Running text
repeats its words, so each worker encodes a distinct piece once and looks up
the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from avimap.llm.words import span_hashes, text_bytes

BATCH_BYTES = 4 << 20
ENCODE_BYTES = 1 << 20
SLOTS = 1 << 20
KEPT_IDS = 1 << 21

_SPACE = 0x20
# First bytes of characters that are, or in UTF-8 may begin, white space.
_MAYBE_WHITE = np.zeros(256, dtype=bool)
_MAYBE_WHITE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b",.;:!?)")] = True
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
# Second bytes of the letters from U+00C0 to U+00FF, whose first byte is 0xC3.
_LATIN = np.zeros(256, dtype=bool)
_LATIN[0x80:0xC0] = True
_LATIN[[0x97, 0xB7]] = False


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the pieces of all texts start, in order."""
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == _SPACE) & ~_MAYBE_WHITE[data[1:]]
    last = offsets[1:] - 1
    cut[last[last >= 0]] = False  # what follows belongs to another text
    letter = _LETTERS[data]
    letter[1:] |= _LATIN[data[1:]] & (data[:-1] == 0xC3)
    cut[1:] |= _MARKS[data[1:]] & letter[:-1]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Token ids of text pieces, with the pieces met lately kept by their hash."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are the parallel part
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.starts = np.zeros(SLOTS, np.int32)
        self.lengths = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row and the number of each, in batches of even size in bytes."""
        ids, lengths, at = [], [], 0
        while at < len(pieces):
            batch, held = [], 0
            while at < len(pieces) and (held < ENCODE_BYTES or not batch):
                batch.append(pieces[at].decode("utf-8", "replace"))
                held += len(pieces[at])
                at += 1
            for found in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False):
                ids.append(np.array(found.ids, np.uint32))
                lengths.append(len(ids[-1]))
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), np.array(lengths, np.int64)

    def encode(self, texts: pa.Array, with_ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Number of tokens of each text and, if asked for, the ids of all texts in a row."""
        data, offsets = text_bytes(texts)
        start = piece_starts(data, offsets)
        end = np.append(start[1:], len(data))
        first = np.searchsorted(start, offsets)
        hashes = span_hashes(data, start, end) | np.uint64(1)
        slot = (hashes >> np.uint64(40)).astype(np.int64) % SLOTS
        new = np.flatnonzero(self.keys[slot] != hashes)
        if self.used > KEPT_IDS:
            self._forget()
            new = np.arange(len(hashes))
        distinct, where = np.unique(hashes[new], return_index=True)
        raw = data.tobytes()
        where = new[where]
        ids, lengths = self._encode(
            [raw[a:b] for a, b in zip(start[where].tolist(), end[where].tolist(), strict=True)]
        )
        starts = self.used + np.cumsum(lengths) - lengths
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * len(ids) + self.used, np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        length, begin = self.lengths[slot], self.starts[slot]
        back = np.searchsorted(distinct, hashes[new])
        length[new], begin[new] = lengths[back], starts[back]
        at = slot[where]
        # Two new pieces may want the same slot: the whole entry must come from one of them.
        self.keys[at], self.starts[at], self.lengths[at] = distinct, starts, lengths
        total = np.concatenate([[0], np.cumsum(length)])
        counts = total[first[1:]] - total[first[:-1]]
        if not with_ids:
            return counts, None
        flat = np.repeat(begin - total[:-1], length) + np.arange(total[-1])
        return counts, self.ids[flat]


@lru_cache(maxsize=2)
def encoder(spec: str) -> PieceEncoder:
    """The encoder of a tokenizer file's content, one per worker process."""
    return PieceEncoder(spec)


def balanced(batch: pa.RecordBatch, column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes of text each; a longer text comes alone."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    group = np.cumsum(sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)
