"""Words and word shingles of a text as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_rng = np.random.default_rng(64)
_LETTER = _rng.integers(0, 2**64, 256, np.uint64)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_FACTOR = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_FACTOR, pow(_FACTOR, -1, 2**64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that sums and orders of them are random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = 1_000_000) -> Iterator[tuple[int, list]]:
    """Consecutive texts of about ``limit`` bytes together, each slice with the place of its first text.

    Only one slice at a time is turned into Python strings.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = min(int(np.searchsorted(ends, before + limit)) + 1, len(texts))
        yield start, texts.slice(start, end - start).to_pylist()
        start = end


def word_hashes(texts: list, any_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """For each word of all texts, in order: the place of its text, and a hash of the word.

    Words are divided by ASCII white space; with ``any_case``, A-Z count as a-z. A word's hash is a polynomial
    in its bytes, taken from running sums over all the texts.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    if any_case:
        parts = [p.lower() for p in parts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    first, after = edges[0::2], edges[1::2]
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    power, inverse = _powers_to(len(data))
    sums = np.cumsum(_LETTER[data] * power[:len(data)])
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    ends = np.cumsum([len(p) + 1 for p in parts])
    return np.searchsorted(ends, first, side="right"), mixed((sums[after - 1] - before) * inverse[first])


def shingle_sets(texts: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words of each text: the place of the text and the hash, in this order.

    Of a text with fewer words, the whole sequence is one shingle; a text without words has none.
    """
    text, words = word_hashes(texts)
    counts = np.bincount(text, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    n = max(len(words) - width + 1, 0)
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_FACTOR) + words[k:n + k]
    inside = text[:n] == text[width - 1:n + width - 1]
    text, total = text[:n][inside], total[inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = counts[short].astype(np.uint64)
        for k in range(width - 1):
            more = counts[short] > k
            whole[more] = whole[more] * np.uint64(_FACTOR) + words[starts[short[more]] + k]
        text, total = np.concatenate([text, short]), np.concatenate([total, whole])
        order = np.argsort(text, kind="stable")
        text, total = text[order], total[order]
    total = mixed(total)
    ends = np.cumsum(np.bincount(text, minlength=len(texts)))
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        total[a:b].sort()
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return text[new], total[new]
