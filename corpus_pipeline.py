"""A training corpus from raw documents, in five stages.

Each stage takes all documents that the one before it kept, and its result is
written as Parquet and read again, so a failure costs one stage at most. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.llm.leaks import find_leaks
from regforge.llm.mixing import mix
from regforge.llm.quality import keep_good
from regforge.llm.similar import near_duplicates
from regforge.llm.templates import drop_recurring
from regforge.operators.relate import by_keys
from regforge.sources.tables import scratch_root, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resampling towards good, non-toxic text keeps."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return keep_good(docs, labels).where("kept").select(docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents."""
    return drop_recurring(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return by_keys(docs, copies, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return by_keys(docs, find_leaks(docs, benchmark).select("doc_id"), "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed corpus: each document as often as its source's target asks for."""
    return mix(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("recurring_lines", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
