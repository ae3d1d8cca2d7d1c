"""Wide-to-long and long-to-nested reshaping.

All of these are narrow (no shuffle) except ``nest_rows``, which groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regforge.functions.text import col, split_on


def columns_between(df: DataFrame, first: str, last: str) -> list[str]:
    """The inclusive run of columns from ``first`` to ``last`` in table order."""
    names = list(df.columns)
    i, j = names.index(first), names.index(last)
    if j < i:
        raise ValueError(f"{last!r} comes before {first!r}")
    return names[i : j + 1]


def melt(
    df: DataFrame,
    ids: Sequence[str | Column],
    columns: Sequence[str],
    name_col: str = "name",
    value_col: str = "value",
    value: Callable[[Column], Column] | None = None,
    extra: dict[str, Callable[[str], Column]] | None = None,
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per (input row, melted column); nulls are kept.

    ``value`` transforms each cell (e.g. cleaning). ``extra`` adds columns
    computed from the column name; given literal names they are folded to
    constants by the optimizer. ``keep`` is a predicate on the (transformed)
    value; a null predicate drops the cell. It runs as a filter fused with
    the generator in one generated-code stage (a higher-order filter inside
    the generator would disable code generation for the whole stage).
    """
    value = value or (lambda c: c)
    extra = extra or {}
    cells = [
        F.struct(
            F.lit(name).alias(name_col),
            value(col(name)).cast("string").alias(value_col),
            *[fn(name).alias(key) for key, fn in extra.items()],
        )
        for name in columns
    ]
    id_cols = [col(i) if isinstance(i, str) else i for i in ids]
    if any(not isinstance(i, str) for i in ids):
        # Compute derived id columns once per input row, below the generator;
        # written in the same select they would be evaluated per output row.
        staged = df.select(*id_cols, *[col(c) for c in columns])
        df, id_cols = staged, [col(c) for c in staged.columns[: len(id_cols)]]
    out = df.select(*id_cols, F.inline(F.array(*cells)))
    if keep is not None:
        out = out.where(F.coalesce(keep(F.col(value_col)), F.lit(False)))
    return out


def split_rows(
    df: DataFrame,
    column: str,
    separator: str,
    piece_col: str | None = None,
    position_col: str | None = None,
    keep_null: bool = False,
) -> DataFrame:
    """One row per piece of ``column`` split on the exact ``separator``.

    Empty pieces are kept. A null cell gives no row, or one null row with
    ``keep_null``. ``position_col`` records the 0-based piece position.
    """
    piece_col = piece_col or column
    others = [col(c) for c in df.columns if c != column]
    pieces = split_on(col(column), separator)
    if position_col:
        gen = (F.posexplode_outer if keep_null else F.posexplode)(pieces).alias(position_col, piece_col)
    else:
        gen = (F.explode_outer if keep_null else F.explode)(pieces).alias(piece_col)
    return df.select(*others, gen)


def nest_rows(df: DataFrame, keys: Sequence[str], name: str, size_col: str | None = None) -> DataFrame:
    """Pack the non-key columns into one array of structs per key.

    Null keys form one group. Element order is not defined. The collect
    merges map-side, so a key with many rows is combined before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    aggs = [F.collect_list(F.struct(*[col(c) for c in rest])).alias(name)]
    if size_col:
        aggs.insert(0, F.count(F.lit(1)).alias(size_col))
    return df.groupBy(*[col(k) for k in keys]).agg(*aggs)


def unnest_rows(df: DataFrame, name: str) -> DataFrame:
    """Expand an array of structs back into rows and columns."""
    others = [col(c) for c in df.columns if c != name]
    return df.select(*others, F.inline(col(name)))
