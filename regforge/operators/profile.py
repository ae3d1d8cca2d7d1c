"""Column profiles computed in one scan.

Each profile melts the chosen columns into ``(column_name, value)`` and
aggregates once, instead of one pass per column. Aggregates merge
map-side, so a column dominated by one value does not make a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regforge.functions.text import col
from regforge.operators.reshape import melt


def values_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every cell of ``columns``, cast to text."""
    return melt(df, [], columns, "column_name", "value")


def _one_row_to_long(row_df: DataFrame, columns: Sequence[str], value_col: str) -> DataFrame:
    return melt(row_df, [], columns, "column_name", value_col)


def column_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values per column; a column with nulls has one null row."""
    return values_long(df, columns).distinct()


def column_has_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, has_null)`` for every column."""
    flags = df.agg(
        *[F.coalesce(F.max(col(c).isNull()), F.lit(False)).alias(c) for c in columns]
    )
    return melt(flags, [], columns, "column_name", "has_null").select(
        "column_name", F.col("has_null").cast("boolean").alias("has_null")
    )


def empty_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns whose every cell is null."""
    counts = df.agg(*[F.count(col(c)).alias(c) for c in columns])
    long = melt(counts, [], columns, "column_name", "n")
    return long.where(F.col("n").cast("long") == 0).select("column_name")


def value_counts(df: DataFrame, columns: Sequence[str], null_bucket: bool = False) -> DataFrame:
    """``(column_name, value, n)``; null is a value.

    With ``null_bucket`` every column has exactly one null row, with n = 0
    when it has no null cell.
    """
    long = values_long(df, columns).withColumn("w", F.lit(1))
    if null_bucket:
        zero = df.sparkSession.createDataFrame(
            [(c, None, 0) for c in columns], "column_name string, value string, w int"
        )
        long = long.unionByName(zero)
    return long.groupBy("column_name", "value").agg(F.sum("w").cast("long").alias("n"))


def top_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null values per column.

    Ranks by count descending, then value ascending. The rank filter lets
    Spark keep only the top ``k`` per column in each partition before the
    window's shuffle.
    """
    counts = (
        values_long(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", "n")
    )


def distinct_estimates(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimates of distinct non-null values, one pass for all columns.

    Each column feeds one sketch of 2**lg_k buckets (lg_k = 14: relative
    standard error about 0.8%, so estimates stay well within 5%). Sketches
    are compact binary buffers that merge map-side and across partitions.
    Values are compared as text, which keeps distinct values distinct.
    """
    est = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(col(c).cast("string"), lg_k)).alias(c) for c in columns]
    )
    return melt(est, [], columns, "column_name", "n_distinct").select(
        "column_name", F.col("n_distinct").cast("double")
    )
