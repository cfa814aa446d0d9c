"""Hashes of byte strings, words and word shingles with NumPy.

A text is hashed once as a running sum of ``(byte + 1) * R**position`` modulo
2**64 with an odd ``R``. Since ``R`` has an inverse, the hash of any span
follows from two entries of that sum, so all words, shingles or fixed-length
strings of a text cost a few array operations whatever their number.
"""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_ROOT = 0xD6E8FEB86659FD93
_INVERSE = pow(_ROOT, -1, 1 << 64)
_STEP = 0x9E3779B97F4A7C15

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = {_ROOT: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < n:
        size = max(n, 2 * len(table), 1 << 14)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; distinct inputs stay distinct."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` reads the hash of any span of ``data``."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _power_table(_ROOT, len(data))
    np.cumsum(terms, out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``[start, end)``; equal strings hash alike at any position."""
    h = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts]
    return mix(h + (ends - starts).astype(np.uint64) * np.uint64(_STEP))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of non-separator bytes."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def as_bytes(text: str | bytes | None) -> np.ndarray:
    """The UTF-8 bytes of a text as an array; null gives none."""
    if text is None:
        return np.zeros(0, dtype=np.uint8)
    return np.frombuffer(text if isinstance(text, bytes) else text.encode(), dtype=np.uint8)


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """One hash per word, with A-Z lower-cased."""
    data = _LOWER[as_bytes(text)]
    starts, ends = word_spans(data)
    return span_hash(running_hash(data), starts, ends)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` items; a shorter sequence gives one hash of all its items."""
    n = len(words)
    if n == 0:
        return np.zeros(0, dtype=np.uint64)
    size = min(width, n)
    total = np.full(n - size + 1, size, dtype=np.uint64)
    factor = _STEP
    for j in range(size):
        total += words[j:n - size + 1 + j] * np.uint64(factor)
        factor = factor * _ROOT & _MASK
    return mix(total)


def shingle_set(text: str | bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles."""
    return np.unique(window_hashes(word_hashes(text), width))
