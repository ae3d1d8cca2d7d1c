"""Vectorised word hashing of text columns inside Arrow tasks.

Texts are never turned into Python strings: the words of a whole Arrow
batch are found and hashed with numpy on the column's UTF-8 buffer. A word
is a run of bytes other than space and ``\\t \\n \\v \\f \\r``, with A-Z
lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts of about this many bytes are hashed at a time; it bounds a task's memory.
CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


@dataclass
class Words:
    """The words of some rows: row ``i`` owns ``hashes[starts[i]:starts[i + 1]]``."""

    rows: pa.RecordBatch
    starts: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_words(data: np.ndarray, offsets: np.ndarray, powers: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word starts per text and word hashes of texts laid end to end in ``data``.

    Each hash is a polynomial in the word's bytes, taken from one running sum.
    """
    if not len(data):
        return np.zeros(len(offsets), dtype=np.int64), np.zeros(0, dtype=np.uint64)
    word = ~_SPACE[data]
    before = np.empty_like(word)
    before[0] = False
    before[1:] = word[:-1]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    before[edge] = False
    begins = np.flatnonzero(word & ~before)
    after = np.empty_like(word)
    after[-1] = False
    after[:-1] = word[1:]
    after[edge - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[begins]) * inverse[begins])
    return np.searchsorted(begins, offsets), hashes


def word_chunks(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[Words]:
    """Hash the words of column ``text`` (null: no words), some rows at a time."""
    size = 2 * CHUNK_BYTES
    powers, inverse = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
        _, where, data = column.buffers()
        offsets = np.frombuffer(where, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
            n = int(offsets[last] - offsets[first])
            if n > size:
                size = 2 * n
                powers, inverse = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
            starts, hashes = hash_words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], powers, inverse)
            yield Words(batch.slice(first, last - first), starts, hashes)
            first = last


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` neighbouring words."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=total[1:])
    return mix((total[n:] - total[:-n]) * _powers(_BASE_INVERSE, len(total) - n))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and each row's first run.

    A row of fewer words gives one run of all its words; a row without words none.
    """
    h, starts = words.hashes, words.starts
    lengths = np.diff(starts)
    run = np.zeros(max(0, len(h) - n + 1), dtype=np.uint64)
    for i in range(n):
        run = mix(run * np.uint64(31) + h[i : i + len(run)] + np.uint64(i + 1)) if len(run) else run
    counts = np.where(lengths >= n, lengths - n + 1, (lengths > 0).astype(np.int64))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(firsts[-1]) - np.repeat(firsts[:-1] - starts[:-1], counts)
    short = np.flatnonzero((lengths > 0) & (lengths < n))
    out = np.zeros(firsts[-1], dtype=np.uint64)
    whole = np.ones(firsts[-1], dtype=bool)
    whole[firsts[short]] = False
    out[whole] = run[at[whole]]
    for row in short:
        value = np.zeros(1, dtype=np.uint64)
        for i, x in enumerate(h[starts[row] : starts[row + 1]]):
            value = mix(value * np.uint64(31) + x + np.uint64(i + 1))
        out[firsts[row]] = mix(value + np.uint64(lengths[row]))[0]
    return firsts, out
