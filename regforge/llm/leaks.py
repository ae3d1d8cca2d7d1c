"""Benchmark decontamination: find documents that hold benchmark passages.

A passage that has most of an item's weight in shingles cannot lack all of the
item's rarest ones, if those weigh more than what may be missing. These are the
item's keys. Documents are searched for keys only, which finds every candidate,
and candidates are verified on all shingles, weighted by how rare they are in
the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.llm.words import Words, shingles, word_chunks
from regforge.sources.tables import table_path

#: Hashes are looked up by so many of their bits first.
_BITS = 22
_LOW = np.uint64((1 << _BITS) - 1)


class Item:
    """A benchmark item: its distinct shingles in order, their weights, and where its keys stand."""

    def __init__(self, prints: np.ndarray, wanted: np.ndarray, weights: np.ndarray, similarity: float):
        self.length, self.wanted, self.weights = len(prints), wanted, weights
        rarest = np.argsort(-weights, kind="stable")
        missing = (1 - similarity) * weights.sum() * (1 + 1e-9)
        keys = rarest[: np.searchsorted(np.cumsum(weights[rarest]), missing, side="right") + 1]
        self.places = np.flatnonzero(np.isin(prints, wanted[keys]))
        self.keys = prints[self.places]


class Index:
    """The keys of a block of items, with the item and the place of each."""

    def __init__(self, items: list[Item]):
        keys = np.concatenate([np.zeros(0, np.uint64), *(x.keys for x in items)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(x.keys) for x in items])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(x.places for x in items)])[order]
        self.known = np.zeros(1 << _BITS, dtype=bool)
        self.known[keys & _LOW] = True

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each position in ``prints`` that holds a key, the key's item and its place there."""
        at = np.flatnonzero(self.known[prints & _LOW])
        first = np.searchsorted(self.keys, prints[at])
        count = np.searchsorted(self.keys, prints[at], side="right") - first
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(at, count), self.item[entry], self.place[entry]


def _matches(words: Words, index: Index, items: list[Item], n: int, similarity: float) -> Iterator[tuple[int, int, float]]:
    """(row, item, similarity) of the items that some passages hold."""
    firsts, prints = shingles(words, n)
    at, item, place = index.find(prints)
    row = np.searchsorted(firsts, at, side="right") - 1
    best: dict[tuple[int, int], float] = {}
    for r, i, begin in np.unique(np.stack([row, item, at - place], axis=1), axis=0).tolist():
        wanted, weights, length = items[i].wanted, items[i].weights, items[i].length
        # Edits can move the rest of the passage by some words.
        slack = n + length // 4
        there = prints[max(begin - slack, firsts[r]) : min(begin + length + slack, firsts[r + 1])]
        share = float(weights[np.isin(wanted, there)].sum() / weights.sum())
        if share >= similarity:
            best[r, i] = max(share, best.get((r, i), 0.0))
    yield from ((r, i, share) for (r, i), share in best.items())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    min_words: int = 8,
    block_items: int = 20_000,
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` wherever a document holds a benchmark item.

    ``similarity`` is the share of the item's weight in shingles of ``words``
    words that a passage of the document has. Items are compared in blocks of
    ``block_items``, so a benchmark of any size fits in memory. Items of fewer
    than ``min_words`` words, empty and null ones name no passage and are left
    out, and so are null ids. Null and empty documents hold nothing; rows with
    equal ids and texts give equal rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double")
    block: list[tuple[int, str]] = []
    for row in rows.toLocalIterator():
        block.append(tuple(row))
        if len(block) == block_items:
            found, block = found.union(_search(docs, block, words, similarity, min_words)), []
    if block:
        found = found.union(_search(docs, block, words, similarity, min_words))
    return found


def _search(docs: DataFrame, block: list[tuple[int, str]], n: int, similarity: float, min_words: int) -> DataFrame:
    ids, texts = zip(*block)
    batch = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(texts, pa.large_string())], names=["item_id", "text"])
    hashes: list[np.ndarray] = []
    for chunk in word_chunks([batch], "text"):
        hashes += np.split(chunk.hashes, chunk.starts[1:-1])
    long_enough = [i for i, h in enumerate(hashes) if len(h) >= max(min_words, n)]
    prints = [shingles(Words(batch, np.array([0, len(hashes[i])]), hashes[i]), n)[1] for i in long_enough]
    wanted = [np.unique(x) for x in prints]
    every, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *wanted]), return_counts=True)
    rarity = np.log(1 + len(wanted) / np.maximum(1, counts))
    items = [Item(x, w, rarity[np.searchsorted(every, w)], similarity) for x, w in zip(prints, wanted)]
    shared = docs.sparkSession.sparkContext.broadcast((Index(items), items, np.array(ids)[long_enough]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, items, names = shared.value
        for chunk in word_chunks(batches, "text"):
            found = list(_matches(chunk, index, items, n, similarity))
            at, item, share = (np.array(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0).take(pa.array(at)), pa.array(names[item], pa.int64()), pa.array(share)], names=["doc_id", "item_id", "similarity"])

    return docs.where("doc_id is not null").mapInArrow(search, "doc_id long, item_id long, similarity double")


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    return find_leaks(spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "benchmark")))
