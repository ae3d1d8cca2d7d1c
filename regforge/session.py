"""A Spark session configured for the register jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from measured
# sizes, coalesces small shuffles and splits skewed partitions.
# Shuffles aim at partitions of about 256 MiB after coalescing, so set
# spark.sql.shuffle.partitions high for the cluster (several per core at the
# largest input) and let adaptive execution merge the small ones.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app: str = "regforge", master: str | None = None, **conf: str) -> SparkSession:
    """Build or reuse a session. ``spark.checkpoint.dir`` must name a folder
    every executor can reach; iterative jobs and id assignment need it."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
