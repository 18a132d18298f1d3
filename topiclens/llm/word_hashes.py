"""Words and word shingles of many texts at once, as 64-bit hashes.

The functions work on Arrow string arrays inside Spark tasks. They hash the
UTF-8 bytes with array arithmetic, so a task handles a batch of texts without a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in runs of about this many bytes, which bounds the size of
# the temporary arrays. A longer single text forms its own run.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n``."""
    if "up" not in _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of ``texts`` and the offset of each text
    (one more offset than texts). NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def runs(offsets: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into consecutive runs of at most ``limit`` bytes, at least one
    text each; yields the first text and the one after the last."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the number of the first word of each text (one more
    than texts), and where each word starts.

    A word is a run of bytes other than blank, tab, line feed, vertical tab,
    form feed and carriage return; A-Z count as a-z.
    """
    first, last = int(offsets[0]), int(offsets[-1])
    at = (offsets - first).astype(np.int64)
    run = data[first:last]
    if not len(run):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64), np.zeros(0, np.int64)
    inside = ~_IS_SPACE[run]
    cut = np.zeros(len(run) + 1, bool)
    cut[at] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _power_tables(len(run) + 1)
    total = np.zeros(len(run) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[run] * up[:len(run)], out=total[1:])
    words = mix((total[stops] - total[starts]) * down[starts])
    return words, np.searchsorted(starts, at), starts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    weights = np.random.default_rng(size).integers(1, 1 << 62, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    data, offsets = utf8_bytes(texts)
    for i, j in runs(offsets):
        words, first, _ = word_hashes(data, offsets[i:j + 1])
        counts = np.diff(first)
        end = np.repeat(first[1:], counts)
        place = np.arange(len(words))
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        total = np.zeros(len(words), np.uint64)
        for k in range(size):
            total += np.where(place + k < end, padded[k:k + len(words)] * weights[k], np.uint64(0))
        total = mix(total)
        for a, n in zip(first[:-1], counts):
            yield np.unique(total[a:a + max(n - size + 1, min(n, 1))])
