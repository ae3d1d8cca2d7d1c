"""Reading source tables and writing side tables.

Every source is a Parquet dataset ``<base>/<name>.parquet`` (one file or a
folder of parts). Reads prune to the requested columns, so a job that
needs two columns of a 64-column download reads two.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.functions.text import col

# Column holding a row's position in its source: (file path, row index).
POSITION = "_ord"
#: Rows of a source table that one task groups, sorts or joins at a time.
TASK_ROWS = 100_000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    base: str,
    name: str,
    columns: list[str] | None = None,
    position: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Read one source table.

    ``position=True`` adds ``_ord``, a struct of the file path and the row
    index inside that file. It orders rows as the download lists them, is
    stable across re-reads and task retries, and costs no shuffle.

    A scan has as many tasks as the files have splits. ``partitions`` deals the
    rows out to more of them, for a download that is stored as one row group.
    """
    df = spark.read.parquet(table_path(base, name))
    picked = [col(c) for c in (columns if columns is not None else df.columns)]
    if position:
        picked.append(
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ).alias(POSITION)
        )
    out = df.select(*picked)
    return out.repartition(partitions) if partitions else out


def tasks_for(table: DataFrame) -> int:
    """How many tasks to deal a source table out to, so that the memory of one doesn't grow with the table.

    Adaptive execution goes by compressed bytes, which are a small part of what
    similar rows take in memory. Counting reads the files' footers only.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // TASK_ROWS))


def scratch_root(spark: SparkSession) -> str:
    """The folder for checkpoints, which every executor can reach.

    It is the one that the cluster names in ``spark.checkpoint.dir``. Only a
    session on a single machine gets a temporary folder where that is unset.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="regforge-"))
    return context.getCheckpointDir().rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the checkpoint folder, from where lost tasks read it again."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder as a Parquet table and read again.

    It takes a fraction of a checkpoint's disk, but the order of rows is lost.
    """
    path = f"{scratch_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_side_table(df: DataFrame, base: str | None, name: str) -> str:
    """Write ``df`` as Parquet to a new folder under ``base`` and return its path.

    ``base`` defaults to the session's checkpoint folder. Each call makes a
    fresh folder, so nothing already there is overwritten or removed.
    """
    root = (base or scratch_root(df.sparkSession)).rstrip("/")
    path = f"{root}/{name}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path
