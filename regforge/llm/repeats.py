"""Passages that repeat across documents, found with a sparse suffix array.

A full suffix array has an entry for every word. This one keeps the suffixes
that start at a minimiser: the smallest hash among some neighbouring runs of
words. The choice depends on the words alone, so equal passages keep the same
suffixes. The suffixes are sorted over the whole cluster, each is compared with
its nearest neighbours from other documents, and matches are extended to the
left and to the right. Neighbours with a common passage follow each other in the
order, so those who hold it form a run, whose smallest document keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regforge.llm.words import Words, runs, word_chunks
from regforge.sources.tables import stored, table_path

#: One suffix is kept among so many neighbouring ones at least.
SPARSITY = 16
#: Runs are numbered from here on in each partition.
_PARTITION_BIT = 40
_SUFFIX = "doc_id long, at int, suffix binary, before binary"
_ORDER = ("suffix", "doc_id", "at")


def minimisers(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept suffixes in ``words.hashes``, and hashes of their first ``length`` words."""
    seeds = runs(words.hashes, length)
    if len(seeds) < SPARSITY:
        return np.zeros(0, dtype=np.int64), seeds[:0]
    windows = np.lib.stride_tricks.sliding_window_view(seeds, SPARSITY)
    starts = np.arange(len(windows))
    ends = np.repeat(words.starts[1:], np.diff(words.starts))
    inside = starts + SPARSITY + length - 1 <= ends[: len(windows)]
    at = np.unique(starts[inside] + windows[inside].argmin(axis=1))
    return at, seeds[at]


def suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The kept suffixes: a hash of the first ``length`` words, then short hashes of the words around them."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in word_chunks(batches, "text"):
            at, seeds = minimisers(words, length)
            row = np.searchsorted(words.starts, at, side="right") - 1
            # 0 stands for "no word" beyond either end of the text.
            short = (words.hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
            short = np.concatenate([short, np.zeros(1, dtype=np.uint16)])
            step = np.arange(SPARSITY)
            after, before = at[:, None] + length + step, at[:, None] - 1 - step
            after = np.where(after < words.starts[row + 1][:, None], after, len(short) - 1)
            before = np.where(before >= words.starts[row][:, None], before, len(short) - 1)
            suffix = np.concatenate([seeds.astype(">u8")[:, None].view(np.uint8), short[after].view(np.uint8).reshape(len(at), 2 * SPARSITY)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [words.rows.column(0).take(pa.array(row)), pa.array((at - words.starts[row]).astype(np.int32)), _binary(suffix), _binary(short[before].view(np.uint8).reshape(len(at), 2 * SPARSITY))],
                names=["doc_id", "at", "suffix", "before"],
            )

    return docs.mapInArrow(keep, _SUFFIX)


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    if not len(column):
        return np.zeros((0, 1), dtype=kind)
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first words the rows of ``a`` and ``b`` share."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(axis=1)


def _blocks(rows: pa.Table) -> np.ndarray:
    """Bounds of the blocks of neighbours that share the document and the first words."""
    seeds, doc = _matrix(rows["suffix"].combine_chunks(), np.uint8)[:, :8], rows["doc_id"].to_numpy()
    new = (seeds[1:] != seeds[:-1]).any(axis=1) | (doc[1:] != doc[:-1])
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(doc)]])


class Neighbours:
    """Sorted suffixes, and what each shares with its nearest ones from other documents."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows, self.bounds = rows, _blocks(rows)
        self.doc, self.at = rows["doc_id"].to_numpy(), rows["at"].to_numpy()
        self.block = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        suffix, before = _matrix(rows["suffix"].combine_chunks(), np.uint8), _matrix(rows["before"].combine_chunks(), np.uint16)
        after = np.ascontiguousarray(suffix[:, 8:]).view(np.uint16)
        found = []
        for near in (self.bounds[self.block] - 1, self.bounds[self.block + 1]):
            mine = np.flatnonzero((near >= 0) & (near < len(self.doc)))
            mine = mine[(suffix[mine, :8] == suffix[near[mine], :8]).all(axis=1)]
            other = near[mine]
            left, right = _common(before[mine], before[other]), _common(after[mine], after[other])
            found.append((mine, self.at[mine] - left, self.at[mine] + length + right, other))
        self.mine, self.start, self.stop, self.other = (np.concatenate(x) for x in zip(*found))

    def linked(self, min_words: int) -> np.ndarray:
        """Whether each block shares a whole passage with the one before it."""
        out = np.zeros(len(self.bounds) - 1, dtype=bool)
        long = self.stop - self.start >= min_words
        out[np.maximum(self.block[self.mine], self.block[self.other])[long]] = True
        return out

    def matches(self, runs: np.ndarray, first: int, last: int) -> pa.Table:
        """The passages in the blocks from ``first`` up to ``last``, with the run of each suffix."""
        chosen = (self.block[self.mine] >= first) & (self.block[self.mine] < last)
        mine = self.mine[chosen]
        columns = [self.doc[mine], self.start[chosen], self.stop[chosen], self.doc[self.other[chosen]], runs[mine]]
        return pa.table([pa.array(c) for c in columns], names=["doc_id", "start", "stop", "other_doc_id", "run"])


_KINDS = [("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("other_doc_id", pa.int64()), ("run", pa.int64()), ("at", pa.int32()), ("suffix", pa.binary()), ("before", pa.binary()), ("joins", pa.int64())]
_FOUND = "doc_id long, start int, stop int, other_doc_id long, run long, at int, suffix binary, before binary, joins long"


def _out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    columns = [rows[k].cast(kind) if k in rows.column_names else pa.nulls(len(rows), kind) for k, kind in _KINDS]
    yield from pa.table(columns, names=[k for k, _ in _KINDS]).combine_chunks().to_batches()


def neighbours(ordered: DataFrame, length: int, min_words: int) -> DataFrame:
    """Matches between neighbours in each sorted partition, and the suffixes at the partition's two ends.

    All have the ``run`` of neighbours with a common passage that they are in.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs are numbered within the partition.
        run, done, held = TaskContext.get().partitionId() << _PARTITION_BIT, 0, None

        def compared(rows: pa.Table, last: int) -> tuple[Neighbours, np.ndarray, pa.Table]:
            found = Neighbours(rows, length)
            apart = ~found.linked(min_words)
            apart[0] = False
            runs = (run + np.cumsum(apart))[found.block]
            return found, runs, found.matches(runs, done, len(found.bounds) - 1 + last)

        def end(rows: pa.Table, runs: np.ndarray, first: int, stop: int) -> Iterator[pa.RecordBatch]:
            return _out(rows.slice(first, stop - first).append_column("run", pa.array(runs[first:stop])))

        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])]).combine_chunks()
            if len(_blocks(held)) < 4:
                continue
            # More of the last block can follow, so it waits, with the one before it for comparison.
            found, runs, matches = compared(held, -1)
            if first:
                yield from end(held, runs, 0, found.bounds[1])
                first = False
            yield from _out(matches)
            run, done, held = int(runs[found.bounds[-3]]), 1, held.slice(found.bounds[-3])
        if held:
            found, runs, matches = compared(held, 0)
            yield from _out(matches)
            yield from end(held, runs, 0 if first else found.bounds[-2], len(runs))

    return ordered.select("doc_id", "at", "suffix", "before").mapInArrow(compare, _FOUND)


def across(ends: DataFrame, length: int, min_words: int) -> DataFrame:
    """Matches between neighbours that were in different partitions, and which runs they join.

    ``ends`` holds two blocks for each partition, in order, so one task compares them.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        found, runs = Neighbours(table, length), table["run"].to_numpy()
        joined = np.concatenate([[False], (found.block[1:] == found.block[:-1]) | found.linked(min_words)[found.block[1:]]])
        # A chain of joined runs takes the name of its first one.
        heads: dict[int, int] = {}
        for i in np.flatnonzero(joined & (runs != np.roll(runs, 1))).tolist():
            heads[int(runs[i])] = heads.get(int(runs[i - 1]), int(runs[i - 1]))
        yield from _out(found.matches(runs, 0, len(found.bounds) - 1))
        yield from _out(pa.table([pa.array(list(heads), pa.int64()), pa.array(list(heads.values()), pa.int64())], names=["run", "joins"]))

    return ends.mapInArrow(compare, _FOUND)


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Where documents hold passages of at least ``min_words`` words that others hold too.

    Gives ``doc_id``, ``start`` and ``stop`` (places of words, from 0, ``stop``
    excluded), ``n_words`` and ``other_doc_id``, the smallest document of all that
    hold it; for that document itself, another one. A passage can go from every
    document whose ``other_doc_id`` is smaller, and one copy stays. Matches that
    overlap are one passage if all of them can go or all stay.

    Words are compared with A-Z lower-cased. Null and empty texts hold nothing,
    rows with a null id are left out, and rows that share an id count as one
    document, which does not repeat itself. An empty table has no passages.
    ``min_words`` is at least ``SPARSITY``, 16, as shorter ones can lie between the kept suffixes.
    """
    if min_words < SPARSITY:
        raise ValueError(f"min_words must be {SPARSITY} or more, not {min_words}")
    length = min_words - SPARSITY + 1
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    ordered = suffixes(rows, length).repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    found = neighbours(ordered, length, min_words).transform(stored)
    ends = found.where("suffix is not null").select("doc_id", "at", "suffix", "before", "run").repartition(1).sortWithinPartitions(*_ORDER)
    parted = across(ends, length, min_words).transform(stored)
    matches = found.unionByName(parted).where("stop is not null").select("doc_id", "start", "stop", "other_doc_id", "run")
    # Few runs go on in another partition; there are as many as partitions at most.
    heads = F.broadcast(parted.where("joins is not null").select("run", "joins"))
    matches = matches.join(heads, "run", "left").withColumn("run", F.coalesce("joins", "run")).drop("joins")
    return _merged(_grouped(matches, min_words)).where(F.col("n_words") >= min_words)


def _grouped(matches: DataFrame, min_words: int) -> DataFrame:
    """The matches with the smallest document of their run in place of a larger neighbour."""
    firsts = matches.where(F.col("stop") - F.col("start") >= min_words).groupBy("run").agg(F.least(F.min("doc_id"), F.min("other_doc_id")).alias("_first"))
    first = F.when(F.col("_first") < F.col("doc_id"), F.col("_first")).otherwise(F.col("other_doc_id"))
    return matches.join(firsts, "run", "left").withColumn("other_doc_id", first).drop("_first", "run")


def _merged(matches: DataFrame) -> DataFrame:
    """Overlapping matches of a document as one."""
    goes = (F.col("other_doc_id") < F.col("doc_id")).alias("_goes")
    each = matches.groupBy("doc_id", goes, "start").agg(F.max("stop").alias("stop"), F.min("other_doc_id").alias("other_doc_id"))
    of_doc = Window.partitionBy("doc_id", "_goes").orderBy("start")
    reached: Column = F.max("stop").over(of_doc.rowsBetween(Window.unboundedPreceding, -1))
    part = F.sum("_new").over(of_doc.rowsBetween(Window.unboundedPreceding, 0))
    return (
        each.withColumn("_new", F.when(F.col("start") <= reached, 0).otherwise(1))
        .withColumn("_part", part)
        .groupBy("doc_id", "_goes", "_part")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("other_doc_id").alias("other_doc_id"))
        .select("doc_id", "start", "stop", (F.col("stop") - F.col("start")).alias("n_words"), "other_doc_id")
    )


def repeats_across_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words and more that several documents hold."""
    return repeated_passages(spark.read.parquet(table_path(sf_dir, "documents")))
