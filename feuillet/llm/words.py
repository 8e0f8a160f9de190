"""Words of whole batches of texts as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; ASCII
capitals count as small letters.  Work runs over slices of a batch that hold
about ``SLICE_BYTES`` of text, so memory follows the longest single text, not
the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_RNG = np.random.default_rng(20240607)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15 | 3
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """base**0 … base**(n-1) modulo 2**64, grown by doubling and kept."""
    have = _powers.get(name)
    if have is None:
        have = np.ones(1, np.uint64)
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 2**64))])
    if n <= 2 * SLICE_BYTES:  # the tables of one huge text are not kept
        _powers[name] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    h ^= h >> np.uint64(33)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the n + 1 offsets; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, kind)
    lo, hi = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[lo:hi] if data is not None and hi > lo else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64) - lo


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the n + 1 word offsets of the texts."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    blank = _BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = ~blank[inner]  # a text never continues the word before it
    ends = ~blank
    ends[:-1] &= blank[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = ~blank[last]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("up", _BASE, len(data)), out=total[1:])
    down = _power("down", pow(_BASE, -1, 2**64), len(data))
    return mix((total[stops] - total[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and the shingle offsets of the texts.

    A text of fewer words has one shingle, all of its words; one without words has none.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out = np.concatenate([[0], np.cumsum(n)])
    if not len(words):
        return np.zeros(0, np.uint64), out
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], n)
    room = np.repeat(np.minimum(counts, size), n)
    h = np.zeros(out[-1], np.uint64)
    for k in range(size):
        with_word = padded[at + k]
        h = mix(h * np.uint64(3) + np.where(room > k, with_word, np.uint64(k + 1)))
    return h, out


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, with new offsets."""
    parts = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate([[0], np.cumsum(sizes)])
