"""Quality classifier: importance resampling towards documents labelled good.

Two generative models of hashed n-grams are fitted, one to good text and one
to the whole corpus. A document's log weight is how much likelier the good
model makes it. The documents with the ``k`` highest weights, perturbed by
Gumbel noise, are a sample without replacement in proportion to weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.llm.counts import count_slots, slots
from regforge.llm.words import Words, mix, word_chunks
from regforge.sources.tables import table_path

#: Hashed n-grams are counted in a table of 2**BITS slots for each n.
BITS = 20
#: Added to both models' counts. Single words repeat more often, so they need less.
PRIOR = {1: 1.0, 2: 100.0}


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of each word (n = 1) or pair of neighbours (n = 2)."""
    rows = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    if n == 1:
        return rows, words.hashes
    within = rows[1:] == rows[:-1]
    return rows[1:][within], mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[within]


def fit(docs: DataFrame, good: DataFrame, text: str = "text") -> dict[int, np.ndarray]:
    """For each n, the log of the good model's over the corpus model's probability, by slot."""
    weights = {}

    def counted(rows: DataFrame, n: int) -> np.ndarray:
        def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (ngram_hashes(words, n)[1] for words in word_chunks(batches, text))

        return count_slots(rows.select(text), hashes, BITS).astype(float)

    for n, prior in PRIOR.items():
        target, raw = counted(good, n), counted(docs, n)
        expected = raw * (target.sum() / max(raw.sum(), 1.0))
        weights[n] = np.log((target + prior) / (expected + prior)).astype(np.float32)
    return weights


def log_weight(docs: DataFrame, weights: dict[int, np.ndarray], text: str = "text") -> Column:
    """Log importance weight of each text: the lower one of the n-gram models. Null texts weigh 0."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        found = []
        for words in word_chunks([batch], "text"):
            scores = []
            for n, weight in shared.value.items():
                rows, hashes = ngram_hashes(words, n)
                scores.append(np.bincount(rows, weight[slots(hashes, BITS)], minlength=words.rows.num_rows))
            found.append(np.minimum.reduce(scores))
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return weigh(docs[text])


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` only."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def keep_good(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    label_rows: int = 20_000,
    keep: float = 0.99,
    seed: int = 17,
) -> DataFrame:
    """Add ``log_weight``, ``key`` (weight plus noise) and ``kept`` to the documents.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1; rows with a
    null are left out). The models are fitted on at most ``label_rows``
    labelled documents, four fifths of them; the others set ``k``: as many
    documents are kept as have a key at least as high as the share ``keep`` of
    the held-out good ones. The corpus model counts every document.

    Null and empty texts weigh 0. Rows with equal ids get equal noise. Without
    good labels nothing tells good from bad, so all documents are kept. A
    column of ``docs`` called ``log_weight``, ``key`` or ``kept`` is replaced.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null and toxic is not null")
        .select(F.col("doc_id").alias("_label_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("_good"))
        .groupBy("_label_id")
        .agg(F.min("_good").alias("_good"))
        .orderBy(F.xxhash64("_label_id"), "_label_id")
        .limit(label_rows)
    )
    # At most label_rows rows, so it is safe to broadcast.
    good = docs.select(id_col, text).join(F.broadcast(sample.where("_good")), F.col(id_col) == F.col("_label_id"))
    held_out = F.pmod(F.xxhash64(F.col("_label_id"), F.lit(seed)), F.lit(5)) == 0
    weights = fit(docs, good.where(~held_out), text)
    key = F.col("log_weight") + gumbel(F.col(id_col), seed)
    tried = good.where(held_out)
    tried = tried.withColumn("log_weight", log_weight(tried, weights, text)).select(key.alias("key"))
    cut = tried.agg(F.percentile("key", F.lit(1 - keep))).first()[0]
    scored = docs.withColumn("log_weight", log_weight(docs, weights, text)).withColumn("key", key)
    return scored.withColumn("kept", F.col("key") >= F.lit(float("-inf") if cut is None else cut))


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents a resampling towards good, non-toxic text keeps, with their weights."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return keep_good(docs, labels).select("doc_id", "source", "log_weight", "key", "kept")
