"""Names for helper columns that no input column can clash with."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``rows`` is called that."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
