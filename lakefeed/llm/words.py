"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a longest run of bytes other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return). Hashing works on whole Arrow buffers, so its cost does not depend on
the number of words, and its memory depends on the batch, not on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


class Words(NamedTuple):
    """All words of some texts, in order."""

    hashes: np.ndarray
    first: np.ndarray  # where each word begins and ends in ``data``
    end: np.ndarray
    bounds: np.ndarray  # the first word of each text, with one entry more than texts
    data: np.ndarray  # the bytes of all texts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins (one entry more). A null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False, apart: bytes = b"\t\n\v\f\r ") -> Words:
    """The words of all texts: longest runs of bytes other than those in ``apart``.

    A null text has no words. ``lower`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts) + 1, np.int64), data)
    values = np.arange(1, 257, dtype=np.uint64)
    if lower:
        values[ord("A"):ord("Z") + 1] += 32
    values[list(apart)] = 0
    inside = (values > 0)[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] |= inside[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] |= inside[tails]
    starts = np.flatnonzero(first)
    out = np.empty(len(starts), np.uint64)
    # Blocks end where a word starts, so that memory does not grow with the length of a text.
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _BLOCK)), len(starts)))
    powers, inverses = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        low, high = starts[a], starts[b] if b < len(starts) else len(data)
        if high - low > len(powers):
            powers, inverses = _powers(_BASE, high - low), _powers(_INVERSE, high - low)
        own = starts[a:b] - low
        sums = np.add.reduceat(values[data[low:high]] * powers[:high - low], own)
        out[a:b] = mix(sums * inverses[own])
    return Words(out, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets), data)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts)."""
    found = find_words(texts, lower)
    return found.hashes, found.bounds


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def shingles(words: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; other seeds give independent hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    base = int(mix(np.array([seed], np.uint64))[0]) | 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(base, len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:n]) * _powers(pow(base, -1, 2**64), n))


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as the signed integers that Spark's long holds."""
    return hashes.view(np.int64)


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose ``column`` holds about this many bytes, or one longer text.

    Workers outlive their tasks, so what Arrow no longer uses is given back after the last slice."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // most_bytes
    edges = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(edges, [*edges[1:], batch.num_rows], strict=False):
        yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()
