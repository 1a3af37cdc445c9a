"""Word and shingle hashes of whole texts, computed for a batch of texts at once.

Words are runs of characters other than space and the control characters 9 to
13; A to Z count as a to z. A word's hash is a polynomial over its bytes modulo
2**64, taken from running sums over the batch, so the work per byte is a few
array operations whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def run(factor: int) -> np.ndarray:
        steps = np.full(1 << bits, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return run(_BASE), run(_BASE_INVERSE)


def byte_sums(data: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of a polynomial over ``data``, and the factors that take a place out of it.

    ``(sums[b] - sums[a]) * factors[a]`` is a hash of ``data[a:b]`` wherever it stands.
    """
    up, down = _powers(max(int(data.size).bit_length(), 21))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[: data.size], dtype=np.uint64)]), down


def _block_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    sums, factors = byte_sums(_LOWER[data])
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = mix((sums[ends] - sums[starts]) * factors[starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, text_ends)


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the bounds of each text's words (one more than texts)."""
    hashes, bounds, held, size, base = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], [], 0, 0
    for k, text in enumerate(texts):
        held.append(text.encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= _BLOCK or k == len(texts) - 1:
            h, ends = _block_words(held)
            hashes.append(h)
            bounds.append(ends + base)
            base += len(h)
            held, size = [], 0
    return np.concatenate(hashes), np.concatenate(bounds)


def join_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` neighbouring words."""
    count = max(len(words) - n + 1, 0)
    total = np.full(count, n, np.uint64)
    for j in range(n):
        total = total * np.uint64(_BASE) + words[j : j + count]
    return mix(total)


def shingle_sets(texts: Sequence[str], n: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``n`` words as sorted hashes.

    A text of fewer words, but not none, has its whole sequence as its one
    shingle.
    """
    words, bounds = word_hashes(texts)
    runs = join_hashes(words, n)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= n:
            sets.append(np.unique(runs[start : end - n + 1]))
        else:
            sets.append(join_hashes(words[start:end], end - start) if end > start else words[:0])
    return sets
