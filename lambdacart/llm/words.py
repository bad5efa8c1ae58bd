"""Words and word n-grams of many texts at once, as numpy arrays.

Texts arrive in Arrow batches, so all bytes of a batch lie in one buffer. Words are
runs of bytes other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return); because UTF-8 never uses those bytes inside a longer
character, cutting bytes equals cutting characters. Each word becomes a 64-bit
hash, and an n-gram the hash of its word hashes. A hash is a polynomial in an odd
base modulo 2^64, read off a running sum, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 1 << 20

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
UNCHANGED = np.arange(256, dtype=np.uint8)
LOWER_CASE = UNCHANGED.copy()
LOWER_CASE[ord("A"):ord("Z") + 1] += 32
# Lower case, and white space instead of ASCII punctuation.
LETTERS_AND_DIGITS = LOWER_CASE.copy()
LETTERS_AND_DIGITS[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1
_powers_of: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i up to n; kept for the next call."""
    have = _powers_of.get(base)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b & _MASK, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        have = _powers_of[base] = (pair[0], pair[1])
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all 64 bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    up, down = _powers(base, len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """The words of a run of texts.

    ``data`` holds the bytes, ``starts`` and ``ends`` each word's place in them,
    ``first`` the number of the first word of each text and, last, the number of all
    words. Null and empty texts have no words.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray = UNCHANGED):
        if not pa.types.is_large_string(texts.type):
            texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        lo, hi = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[lo:hi] if hi > lo else np.zeros(0, np.uint8)
        self.data = raw if table is UNCHANGED else table[raw]
        bounds = offsets - lo if len(texts) else np.zeros(1, np.int64)
        inside = np.zeros(len(raw) + 2, dtype=bool)
        np.logical_not(SEPARATORS[self.data], out=inside[1:-1])
        opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = bounds[inside[bounds] & inside[bounds + 1]]  # texts that touch without white space
        opens[cuts] = closes[cuts] = True
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes)
        self.first = np.searchsorted(self.starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, head: int | None = None) -> np.ndarray:
        """One hash per word; with ``head``, of its first so many bytes only."""
        ends = self.ends if head is None else np.minimum(self.ends, self.starts + head)
        return _span_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, ends, _BYTE_BASE)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words that lie in one text, and where each starts."""
    counts = np.diff(first)
    keep = np.maximum(counts - n + 1, 0)
    total = int(keep.sum())
    at = np.arange(total) + np.repeat(first[:-1] - (np.cumsum(keep) - keep), keep)
    return _span_hashes(hashes, at, at + n, _WORD_BASE), at


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows with at most CHUNK_BYTES of text (or one row)."""
    sizes = batch.column(column).cast(pa.large_string())
    offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset:sizes.offset + len(sizes) + 1] \
        if len(sizes) else np.zeros(1, np.int64)
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end
