"""Gap-free surrogate ids in a chosen order, at any size.

A window ``row_number()`` without a partition moves every row into one
task. Here the rows are range-partitioned on the order instead, the
partition contents are fixed with a reliable checkpoint (range bounds come
from sampling, so a recomputation could move rows between partitions),
rows are counted per partition, and each row's id is its partition's
running offset plus its position inside the partition. Only one number per
partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regforge.sources.tables import saved

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def assign_ids(
    df: DataFrame,
    order: Sequence[Column],
    start: int = 1,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col``: ``start``, ``start + 1``, ... following ``order``.

    ``order`` must be a total order over the rows (add tie-breakers),
    otherwise ties are numbered arbitrarily. Needs ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = ranged.transform(saved)
    pid = F.spark_partition_id()
    sizes = dict(
        (r["pid"], r["n"])
        for r in fixed.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    n_parts = fixed.rdd.getNumPartitions()
    counts = [sizes.get(i, 0) for i in range(n_parts)]
    offsets = [0, *accumulate(counts)][:n_parts] or [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    in_partition = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _PARTITION_SHIFT)
    return fixed.withColumn(id_col, F.lit(start).cast("long") + offset + in_partition)
