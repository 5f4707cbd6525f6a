"""Words and word shingles of Arrow text columns as 64-bit hashes, computed over whole buffers with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = (9, 10, 11, 12, 13, 32)
#: Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 4 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash as a-z
_SPACE = np.isin(np.arange(256), WHITE_SPACE)
_BASE = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base & _MASK, np.uint64)])


_POWERS = [_powers(_BASE, 1 << 16), _powers(pow(_BASE, -1, 2**64), 1 << 16)]


def _grown_powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        size = 1 << n.bit_length()
        _POWERS[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)]
    return _POWERS


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows of about SLICE_BYTES of text, each with its first row's number."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array, kinds: np.ndarray = ~_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z read as a-z, and the number of each row's first word (one more at the end).

    `kinds` gives each byte's kind, 0 between words. A word is a run of one kind: by default, what is not white space.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.null_count:  # a null may cover bytes
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    rows = offsets - offsets[0]
    kind = np.r_[kinds[data], kinds[:1] & 0]
    before = np.r_[kinds[:1] & 0, kind[:-1]]
    edge = kind != before
    edge[rows] = True
    starts = np.flatnonzero((kind != 0) & edge)
    ends = np.flatnonzero((before != 0) & edge)
    power, inverse = _grown_powers(size + 1)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:size], out=total[1:])
    words = (total[ends] - total[starts]) * inverse[starts]
    return mix(words + kind[starts].astype(np.uint64)), np.searchsorted(starts, rows)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of a text's runs of `n` words; of all words as one run if there are fewer; none without words."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = mix(total * np.uint64(_BASE) + words[i:len(words) - n + 1 + i])
    return total


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, part in slices(texts):
        words, first = word_hashes(part)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(shingles(words[a:b], n))
