"""Hashes of words and word n-grams, computed for many texts at once from their bytes.

Words are runs of ASCII letters, digits and bytes beyond ASCII; ASCII letters count as
lower case.  A hash has 64 bits and depends only on the word, or on the words of the n-gram
in order.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lower = np.arange(256)
    lower[65:91] += 32
    word = (lower >= 128) | ((lower >= 48) & (lower <= 57)) | ((lower >= 97) & (lower <= 122))
    return np.where(word, mix(lower.astype(np.uint64) + np.uint64(1)), np.uint64(0))


VALUES = _byte_values()
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        factors = np.ones((2, size), np.uint64)
        factors[:, 1:] = np.array([[MULTIPLIER], [pow(MULTIPLIER, -1, 1 << 64)]], np.uint64)
        _powers = tuple(np.cumprod(factors, axis=1, dtype=np.uint64))
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, words per text) of the texts ``data[offsets[i]:offsets[i + 1]]``.

    Long texts are worked off in pieces that end between words; a word longer than ``piece``
    bytes counts as several.
    """
    if len(data) > piece and len(offsets) == 2:
        found, at = [], 0
        while at < len(data):
            end = min(at + piece, len(data))
            if end < len(data):
                gaps = np.flatnonzero(VALUES[data[at:end]] == 0)
                end = at + int(gaps[-1]) + 1 if len(gaps) else end
            found.append(word_hashes(data[at:end], np.array([0, end - at]), piece)[0])
            at = end
        return np.concatenate(found), np.array([sum(map(len, found))])
    values = VALUES[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts_text = offsets[:-1][np.diff(offsets) > 0]
    begins[starts_text] = inside[starts_text]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = powers(len(data) + 1)
    total = np.cumsum(values * up[:len(data)])
    before = np.where(begin > 0, total[begin - 1], np.uint64(0)) if len(begin) else np.zeros(0, np.uint64)
    hashes = mix((total[end] - before) * down[begin])
    return hashes, np.diff(np.searchsorted(begin, offsets))


def ngram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, number per text) of the runs of ``n`` words; a text with fewer words, but at least
    one, gives a single run of all its words."""
    if not len(words):
        return words, np.zeros_like(counts)
    of = np.repeat(np.arange(len(counts)), counts)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    text = np.concatenate([of, np.full(n, -1)])
    hashes = np.zeros(len(words), np.uint64)
    for k in range(n):
        same = text[k:k + len(words)] == of
        hashes = hashes * np.uint64(MULTIPLIER) + np.where(same, padded[k:k + len(words)], np.uint64(0))
    first = np.zeros(len(words), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    kept = (text[n - 1:n - 1 + len(words)] == of) | (first & (counts[of] < n))
    return mix(hashes[kept]), np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
