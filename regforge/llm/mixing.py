"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the corpus's words. A document's expected copies
are its source's target over the source's size. The expected copies are added
up along the source's documents in order of size, one random offset is added,
and a document is taken once for each whole number its interval crosses. So
each source comes out near its target, and no document is taken more often
than its expected copies, rounded up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regforge.llm.names import spare
from regforge.sources.tables import stored, table_path

#: monotonically_increasing_id() keeps the partition above this bit.
_PARTITION_BIT = 33
_OFFSETS = 1 << 20


def word_count(text: Column) -> Column:
    """Runs of characters other than space and \\t \\n \\v \\f \\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``: 0, 1, 2, ... in the given order, without sorting in one task."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The bounds between partitions come from sampling; the checkpoint fixes them.
    fixed = ranged.withColumn("_at", F.monotonically_increasing_id()).transform(stored)
    part = F.shiftright("_at", _PARTITION_BIT)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    parts = fixed.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at") - F.shiftleft(F.col("_part"), _PARTITION_BIT)
    return fixed.withColumn("_part", part).join(F.broadcast(parts), "_part").withColumn("position", place).drop("_at", "_part", "_before")


def reshare(sources: DataFrame, cap: float) -> DataFrame:
    """Add ``target`` to sources with a ``source_size`` and a ``weight``.

    All sizes together are shared out by weight. A source stops at ``cap``
    times its size, and the others share the rest by weight. The level at
    which nobody is above its cap only rises, so the loop ends.
    """
    full = F.col("source_size") * F.lit(float(cap))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        above = full <= F.lit(level) * F.col("weight")
        n, taken, weight = sources.agg(
            F.count_if(above), F.sum(F.when(above, full).otherwise(0.0)), F.sum(F.when(~above, F.col("weight")).otherwise(0))
        ).first()
        if n == capped or not weight:
            return sources.withColumn("target", F.least(full, F.lit(level) * F.col("weight")))
        level, capped = (total - taken) / weight, n


def draw(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 11, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """How often the mix takes each document.

    Gives ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words of
    its source in the mix), ``copies`` and ``taken`` (words taken). Sources in
    code point order, null last, have the ``weights``, repeating. Null texts
    have no words. Repeated rows are drawn one by one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col("source").alias("source"), word_count(F.col(text)).alias("size"))
    tie = F.xxhash64("doc_id", F.lit(seed))
    placed = numbered(rows, F.asc_nulls_last("source"), F.col("size"), tie, F.col("doc_id"))
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("position").alias("_first"))
    ranked = numbered(sources, F.col("_first"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    shared = reshare(ranked.withColumn("weight", weight).drop("position"), cap)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_OFFSETS)) / F.lit(float(_OFFSETS))
    plan = shared.select(F.col("source").alias("_source"), "source_size", "target", "_first", rate.alias("_rate"), offset.alias("_offset"))
    place = F.col("position") - F.col("_first")
    crossed = F.floor((place + 1) * F.col("_rate") + F.col("_offset")) - F.floor(place * F.col("_rate") + F.col("_offset"))
    return (
        placed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", crossed.cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mix(docs: DataFrame, id_col: str = "doc_id", copy_col: str = "copy", **options: object) -> DataFrame:
    """The mixed corpus: each taken document once per copy, numbered from 1 in ``copy_col``.

    Takes the options of ``draw``. Rows that share an id are taken equally often. An empty table gives no rows.
    """
    key, times = spare(docs, "_id"), spare(docs, "_copies")
    copies = draw(docs, id_col=id_col, **options).groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(times)).where(F.col(times) > 0)
    taken = docs.drop(copy_col).join(copies, F.col(id_col).eqNullSafe(F.col(key)))
    return taken.withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).drop(key, times)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of all sources to weights 1, 2, 3 takes of every document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return draw(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
