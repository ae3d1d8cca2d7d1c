"""Counts of hashed values over a whole corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The slot table is added up in this many blocks, each in one task.
BLOCKS = 64
_SCHEMA = "block int, counts binary"


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The slot of each 64-bit hash in a table of ``2**bits`` slots."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def count_slots(rows: DataFrame, hashes: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """How often each of ``2**bits`` slots is hit by the hashes of all rows.

    Each task counts its own rows into one table, the tables are added up
    block by block, and the driver gets the sum: ``2**bits`` numbers however
    large the corpus is.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, dtype=np.int64)
        waiting, n = [], 0
        for found in hashes(batches):
            waiting.append(slots(found, bits))
            n += len(found)
            if n >= 1 << bits:
                table += np.bincount(np.concatenate(waiting), minlength=1 << bits)
                waiting, n = [], 0
        if waiting:
            table += np.bincount(np.concatenate(waiting), minlength=1 << bits)
        yield _blocks(enumerate(table.reshape(BLOCKS, -1)))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                table = _numbers(counts.as_buffer(), bits)
                tables[block] = tables[block] + table if block in tables else table
        yield _blocks(tables.items())

    total = np.zeros((BLOCKS, (1 << bits) // BLOCKS), dtype=np.int64)
    for row in rows.mapInArrow(count, _SCHEMA).repartition(BLOCKS, "block").mapInArrow(add, _SCHEMA).collect():
        total[row["block"]] = _numbers(row["counts"], bits)
    return total.reshape(-1)


def _blocks(tables: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Each block in the narrowest integers that hold it."""
    packed = [(block, table.astype(np.min_scalar_type(int(table.max()))).tobytes()) for block, table in tables]
    return pa.RecordBatch.from_arrays([pa.array([b for b, _ in packed], pa.int32()), pa.array([c for _, c in packed], pa.binary())], names=["block", "counts"])


def _numbers(packed: bytes, bits: int) -> np.ndarray:
    n = (1 << bits) // BLOCKS
    return np.frombuffer(packed, dtype=f"u{len(packed) // n}").astype(np.int64)
