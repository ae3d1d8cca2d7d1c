"""The list of currently approved meat establishments, kept up to date by a stream.

Each release restates the establishments it lists. An approval number's current
rows are those with its latest release time, whatever the order of arrival, so a
late row with an older time changes nothing.

``update_list`` is a ``foreachBatch`` sink. It merges a batch of new audit rows
with the stored list and stores the result as the next version, so a release
costs one pass over the list and its own rows, not over all earlier releases.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regforge.functions.dates import parse_day_first
from regforge.functions.text import clean_cell, col
from regforge.plans.meat import APPROVAL, MEAT, RELEASED, flag_columns, flagged
from regforge.sources.tables import scratch_root, table_path

#: Columns of the stored list; ``_released_at`` tells which rows are current.
LIST_SCHEMA = (
    f"{APPROVAL} string, TradingName string, Town string, County string, Activity string, operations array<string>, "
    "outcome string, next_audit_due_date date, released date, _released_at timestamp"
)
# Version of the list that a stored row belongs to: the number of the batch that made it.
VERSION = "_batch"
# The write that stored a row; a batch that is replayed after a failure has several.
WRITE = "_write"


def entries_of(meat: DataFrame) -> DataFrame:
    """Audit rows with an approval number, as entries of the list whose operations are still the bits of ``_flags``."""
    return meat.select(
        *[clean_cell(col(c)).alias(c) for c in (APPROVAL, "TradingName", "Town", "County", "Activity")],
        flagged(meat).alias("_flags"),
        F.lower(clean_cell(col("Outcome"))).alias("outcome"),
        parse_day_first(clean_cell(col("NextAuditDueDate"))).alias("next_audit_due_date"),
        F.to_date(col(RELEASED)).alias("released"),
        col(RELEASED).cast("timestamp").alias("_released_at"),
    ).where(F.col(APPROVAL).isNotNull())


def latest_of(entries: DataFrame, flags: list[str]) -> DataFrame:
    """The distinct entries with the latest release time of their approval number.

    Each task keeps only its own latest rows of a number before they are
    shuffled, so a number with very many rows makes no large group. The bits of
    ``_flags`` become the names in ``flags`` after that; entries from a stored
    list have names already and no bits.
    """
    newest = Window.partitionBy(APPROVAL).orderBy(F.desc_nulls_last("_released_at"))
    latest = entries.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank")
    names = F.array_compact(F.array(*[F.when(F.col("_flags").bitwiseAND(1 << i) != 0, f) for i, f in enumerate(flags)]))
    stored = [F.col("operations")] if "operations" in entries.columns else []
    return latest.withColumn("operations", F.coalesce(*stored, names)).drop("_flags").distinct()


def read_list(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of the list.

    A batch that is replayed after a failure may store its rows again, so those
    of several writes, or of unknown ones, are read as a set. The rows of one
    write are distinct.
    """
    stored = spark.read.schema(f"{LIST_SCHEMA}, {WRITE} string, {VERSION} long").parquet(path)
    rows = stored.where(F.col(VERSION) == version)
    writes = rows.select(WRITE).distinct().head(2)
    rows = rows.drop(VERSION, WRITE)
    return rows if len(writes) == 1 and writes[0][0] else rows.distinct()


def update_list(path: str):
    """A ``foreachBatch`` function that stores the list at ``path`` as it is after each batch.

    Versions are only added. Those before the last one serve readers that are
    still at work, and can be removed by age.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        entries = entries_of(batch)
        if batch_id:
            entries = entries.unionByName(read_list(batch.sparkSession, path, batch_id - 1), allowMissingColumns=True)
        latest = latest_of(entries, flag_columns(batch)).withColumns({VERSION: F.lit(batch_id), WRITE: F.lit(uuid.uuid4().hex)})
        latest.write.mode("append").partitionBy(VERSION).parquet(path)

    return update


def start_current_list_stream(spark: SparkSession, downloads: str, path: str, checkpoint: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Update the list at ``path`` from all files at ``downloads`` that it hasn't seen, then stop.

    ``checkpoint`` and ``path`` belong together and must be on shared storage; a
    later start with both goes on where this one ended.
    """
    stream = spark.readStream.schema(spark.read.parquet(downloads).schema).option("maxFilesPerTrigger", files_per_batch).parquet(downloads)
    return stream.writeStream.foreachBatch(update_list(path)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def last_version(spark: SparkSession, path: str) -> DataFrame:
    """The list as the last batch left it, without its helper column."""
    versions = spark.read.schema(f"{LIST_SCHEMA}, {VERSION} long").parquet(path)
    version = versions.agg(F.max(VERSION)).first()[0]
    return read_list(spark, path, -1 if version is None else version).drop("_released_at")


def current_establishments(spark: SparkSession, base: str) -> DataFrame:
    """The list after all audit rows have gone through the stream, kept in a new folder beside the checkpoints."""
    folder = f"{scratch_root(spark)}/current-establishments-{uuid.uuid4().hex}"
    # A stream takes a table that is a single file only by a pattern.
    downloads = table_path(base, f"{{{MEAT}}}")
    start_current_list_stream(spark, downloads, f"{folder}/list", f"{folder}/progress").awaitTermination()
    return last_version(spark, f"{folder}/list")
