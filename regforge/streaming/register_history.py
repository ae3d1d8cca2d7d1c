"""Append-only register history over successive downloads.

Each release of the meat audit download restates the establishments it
lists. An entry of the establishment register is keyed by establishment,
type and operation; its attributes (company, outcome, audit dates and
frequency) may change from one release to the next, and an entry that a
later release of the same establishment no longer lists has ended.

``register_history_of`` turns all releases seen so far into versions with
``start-date`` and ``end-date``: consecutive releases with the same
attributes form one version; a version ends where the next one starts, or
at the first later release of its establishment that does not list it; a
version still current has no end. Releases are ordered by their release
time, not by file order, so late-arriving rows fall into place.

``merge_release`` is the same computation as a ``foreachBatch`` sink: it
appends the new rows to an append-only table of observations and
rewrites nothing. ``start_register_history_stream`` wires it to a stream
of new download files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regforge.functions.text import clean_cell, col
from regforge.operators.relate import join_null_safe
from regforge.plans.meat import (
    APPROVAL,
    CODES,
    MEAT,
    RELEASED,
    any_operation,
    audits_of,
    entries_of,
    flag_columns,
    operation_register_of,
    outcome_register_of,
    register_entries_of,
    type_register_of,
)
from regforge.sources.tables import read_table, tasks_for

ESTABLISHMENT = "approved-meat-establishment"
ENTRY_KEY = (ESTABLISHMENT, "meat-establishment-type", "meat-establishment-operation")
ENTRY_ATTRIBUTES = (
    "company", "meat-establishment-outcome", "meat-establishment-audit-date",
    "meat-establishment-audit-frequency", "meat-establishment-next-audit-due-date",
)


def observations_of(meat: DataFrame, types: DataFrame, operations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Register entries as stated by each release: entry columns plus ``ReleasedAt``."""
    return register_entries_of(meat, types, operations, outcomes, RELEASED).drop("start-date", "end-date")


def register_history_of(
    observed: DataFrame,
    key: Sequence[str] = ENTRY_KEY,
    attributes: Sequence[str] = ENTRY_ATTRIBUTES,
    snapshot: Sequence[str] = (ESTABLISHMENT,),
    time: str = RELEASED,
    releases: DataFrame | None = None,
) -> DataFrame:
    """Versions of every entry with start and end times and dates.

    A version lasts while every release of the establishment states the entry
    with the same attributes; a release may state it with several. Rows without
    an establishment can't be followed, so each is a version without an end.

    Windows are partitioned by entry or by establishment, never globally.
    ``releases`` gives the (snapshot columns, time) pairs when they are known
    from elsewhere; by default they are those of ``observed``.
    """
    key, attributes, snapshot = list(key), list(attributes), list(snapshot)
    fact = [*key, *attributes]
    observed = observed.select(*[col(c) for c in (*fact, time)]).distinct()
    unnamed = observed.where(" or ".join(f"`{c}` is null" for c in snapshot))
    observed = observed.where(" and ".join(f"`{c}` is not null" for c in snapshot))
    if releases is None:
        followed = with_next_release(observed, snapshot, time)
    else:
        releases = with_next_release(releases.distinct(), snapshot, time)
        followed = join_null_safe(observed, releases, [*snapshot, time], "left")
    return _history(versions_of(followed, fact, time), unnamed, fact, time)


def with_next_release(rows: DataFrame, snapshot: Sequence[str] = (ESTABLISHMENT,), time: str = RELEASED) -> DataFrame:
    """``rows`` with ``_next``, the time of the release that follows in their snapshot, null for the last one."""
    latest_first = Window.partitionBy(*[col(c) for c in snapshot]).orderBy(col(time).desc())
    later = F.lag(col(time)).over(latest_first)
    # Only a release's first row has another release before it; the others take over what it found.
    rows = rows.withColumn("_later", F.when(~later.eqNullSafe(col(time)), later))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_next", F.last("_later", ignorenulls=True).over(so_far)).drop("_later")


def versions_of(followed: DataFrame, fact: Sequence[str], time: str = RELEASED) -> DataFrame:
    """Runs of consecutive releases that state the same ``fact``, from distinct rows of ``with_next_release``."""
    facts = [col(c) for c in fact]
    by_fact = Window.partitionBy(*facts).orderBy(col(time))
    continued = F.lag("_next").over(by_fact).eqNullSafe(col(time))
    marked = followed.withColumn("_new", F.when(continued, 0).otherwise(1))
    running = by_fact.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_version", F.sum("_new").over(running))
    return marked.groupBy(*facts, "_version").agg(
        F.min(col(time)).alias("start_time"),
        F.max_by(F.col("_next"), col(time)).alias("end_time"),
    ).drop("_version")


def _history(versions: DataFrame, unnamed: DataFrame, fact: Sequence[str], time: str = RELEASED) -> DataFrame:
    """The versions and the observations without an establishment, as entries with start and end."""
    facts = [col(c) for c in fact]
    alone = unnamed.select(*facts, col(time).alias("start_time"), F.lit(None).cast("timestamp").alias("end_time"))
    return versions.unionByName(alone).select(
        *facts,
        F.lit(None).cast("string").alias("local-authority"),
        "start_time",
        "end_time",
        F.to_date("start_time").alias("start-date"),
        F.to_date("end_time").alias("end-date"),
    )


def establishment_register_history(spark: SparkSession, base: str) -> DataFrame:
    """Establishment register versions over all releases of the audit download.

    An establishment's releases are those in which one of its rows flags an
    operation Yes, since exactly those rows give observations. The audits are
    dealt out by establishment once, before they become an entry for each type
    and operation, and all later steps run where they are.
    """
    meat = read_table(spark, base, MEAT)
    registers = registers_of(meat, read_table(spark, base, CODES))
    audits = audits_of(meat.where(any_operation(meat)), RELEASED).drop("local-authority")
    establishment = col(ESTABLISHMENT)
    named = with_next_release(audits.where(establishment.isNotNull()).repartition(tasks_for(meat), establishment))
    stated, unnamed = (entries_of(rows, flag_columns(meat), *registers) for rows in (named, audits.where(establishment.isNull())))
    fact = (*ENTRY_KEY, *ENTRY_ATTRIBUTES)
    return _history(versions_of(stated, fact), unnamed, fact)


def registers_of(meat: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The type, operation and outcome registers that observations refer to."""
    return type_register_of(meat, codes), operation_register_of(meat, codes), outcome_register_of(meat)


def release_times_of(meat: DataFrame) -> DataFrame:
    """Distinct (establishment, release time) of rows that flag an operation Yes."""
    listed = meat.where(any_operation(meat))
    return listed.select(clean_cell(col(APPROVAL)).alias(ESTABLISHMENT), col(RELEASED)).distinct()


def merge_release(observations_path: str, registers: tuple[DataFrame, DataFrame, DataFrame]):
    """A ``foreachBatch`` function appending each new download to ``observations_path``.

    The table only grows; a reader gets the current history with
    ``register_history_of(spark.read.parquet(observations_path))``.
    Ids come from published ``registers`` (types, operations, outcomes) so that
    they do not change from batch to batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = observations_of(batch, *registers).withColumn("_batch", F.lit(batch_id))
        rows.write.mode("append").partitionBy("_batch").parquet(observations_path)

    return merge


def start_register_history_stream(
    spark: SparkSession,
    downloads: str,
    observations_path: str,
    checkpoint: str,
    registers: tuple[DataFrame, DataFrame, DataFrame],
    schema=None,
):
    """Merge every new Parquet file under ``downloads`` as it arrives.

    ``checkpoint`` must be a shared folder; the stream restarts from it
    after a failure. A batch replayed after a failure appends rows that are
    already there; the history reads observations as a set, so they change
    nothing.
    """
    schema = schema or spark.read.parquet(downloads).schema
    stream = spark.readStream.schema(schema).parquet(downloads)
    return (
        stream.writeStream.foreachBatch(merge_release(observations_path, registers))
        .option("checkpointLocation", checkpoint)
        .start()
    )
