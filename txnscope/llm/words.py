"""Hash every word of a batch of texts with a few array operations.

A word is a run of ASCII letters and digits and of any characters beyond ASCII;
A-Z count as a-z.  A word's hash is a polynomial in its bytes, read off running
sums over the whole batch, so no Python code runs per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPAN = 1 << 18

_BYTES = np.arange(256)
_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWERED]
_powers = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, _SPAN + 1024), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts; text i has words bounds[i] up to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    prefixes: dict[int, np.ndarray]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def hash_words(data: np.ndarray, offsets: np.ndarray, prefixes: tuple[int, ...] = ()) -> Words:
    """Hashes of all words; ``prefixes`` also asks for the hashes of each word's first bytes, per length."""
    if not len(data):
        empty = np.zeros(0, np.uint64)
        return Words(empty, np.zeros(len(offsets), np.int64), {k: empty for k in prefixes})
    word = _IS_WORD[data]
    before, after = np.empty_like(word), np.empty_like(word)
    before[0], before[1:] = False, word[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[-1], after[:-1] = False, word[1:]
    after[offsets[1:] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    heads = {k: np.empty(len(starts), np.uint64) for k in prefixes}
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _SPAN)))
        base = starts[i]
        codes = _CODES[data[base : ends[j - 1]]]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers_of(_BASE, len(codes))[: len(codes)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        scale = _powers_of(_BASE_INVERSE, len(codes))[s]
        hashes[i:j] = mix((sums[e] - sums[s]) * scale)
        for k, head in heads.items():
            head[i:j] = mix((sums[np.minimum(e, s + k)] - sums[s]) * scale)
        i = j
    return Words(hashes, np.searchsorted(starts, offsets), heads)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``size`` words: text index, hash and first word of each.

    A text with fewer words has one shingle of all its words; a text without words has none.
    """
    h, bounds, counts = words.hashes, words.bounds, words.counts
    factors = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) for k in range(size)]
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), n)
    first = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + bounds[:-1][text]
    width = np.minimum(counts, size)[text]
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    out = width.astype(np.uint64)
    for k, factor in enumerate(factors):
        part = padded[first + k] * factor
        out += part if k == 0 else np.where(width > k, part, np.uint64(0))
    return text, mix(out), first
