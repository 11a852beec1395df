"""Vectorised hashing of the words of many texts at once, for steps that run in Arrow batches.

A batch of texts is one run of bytes. Each byte maps to a random 64-bit
value, a polynomial prefix sum over these values gives the hash of any word
in constant time, and word hashes combine into hashes of word sequences.
All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once, so that temporary arrays stay in a core's cache, and most text bytes of a slice.
SEGMENT_BYTES = 1 << 16
SLICE_BYTES = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


def separators_to_zero(separators: bytes, lower: bool = True) -> np.ndarray:
    """A byte table: separators become 0, A-Z become lower case if asked, the rest stays."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_UP, _DOWN = _powers(_STEP, SEGMENT_BYTES * 2), _powers(_INVERSE, SEGMENT_BYTES * 2)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls and the position where each row starts (and the end)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text each, or a single longer row."""
    _, bounds = text_bytes(batch.column(column))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + max_bytes, side="right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def word_hashes(data: np.ndarray, table: np.ndarray, kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word, where a word is a run of bytes that ``table`` maps above 0.

    If ``kinds`` gives a kind above 0 for each such byte, a word also ends where the kind changes.
    The last byte must be a separator.
    """
    kinds = (table > 0).astype(np.uint8) if kinds is None else kinds
    starts, hashes, lo = [], [], 0
    while lo < len(data):
        hi = min(len(data), lo + SEGMENT_BYTES)
        while hi < len(data) and table[data[hi - 1]]:  # up to the end of the word
            rest = np.flatnonzero(table[data[hi:hi + SEGMENT_BYTES]] == 0)
            hi = hi + int(rest[0]) + 1 if len(rest) else min(len(data), hi + SEGMENT_BYTES)
        code = table[data[lo:hi]]
        kind = np.concatenate(([0], kinds[data[lo:hi]], [0]))
        edge = kind[1:] != kind[:-1]
        first, last = np.flatnonzero(edge[:-1] & (code > 0)), np.flatnonzero(edge[1:] & (code > 0)) + 1
        up, down = (_UP, _DOWN) if len(code) <= len(_UP) else (_powers(_STEP, len(code)), _powers(_INVERSE, len(code)))
        total = np.zeros(len(code) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[code] * up[:len(code)], out=total[1:])
        starts.append(first + lo)
        hashes.append(mix((total[last] - total[first]) * down[first]))
        lo = hi
    return (np.concatenate(starts), np.concatenate(hashes)) if starts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring words; runs may cross texts."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, np.uint64(length), dtype=np.uint64)
    for k in range(length):
        out = out * _ODD + words[k:k + n]
    return mix(out)
