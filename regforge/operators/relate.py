"""Joins, counts and ordered collection.

Registers treat a missing key as a value: a null outcome still finds the
register row whose name is null. Spark's ``=`` never matches null, so the
joins here use ``<=>``, which still plans as a hash or sort-merge join.
They leave the choice of a broadcast to adaptive execution, which measures the
sides at run time. Only ``counted_keys`` asks for one, after it has counted the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regforge.functions.text import col
from regforge.sources.tables import stored

#: Keys that every executor can hold: some ten megabytes.
BROADCAST_KEYS = 500_000


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Row count per key combination; nulls form their own group."""
    return df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | dict[str, str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join where null keys match each other.

    ``on`` is a list of shared names or a mapping left name -> right name.
    The result has the left key columns only. Right and full joins fill them
    from the right side where a row has no left one.
    """
    pairs = dict(on) if isinstance(on, dict) else {k: k for k in on}
    renamed = {r: f"__right_{i}" for i, r in enumerate(pairs.values())}
    r = right.select(*[col(c).alias(renamed.get(c, c)) for c in right.columns])
    cond = [col(lk).eqNullSafe(col(renamed[rk])) for lk, rk in pairs.items()]
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how in ("right", "full", "outer", "right_outer", "full_outer", "rightouter", "fullouter"):
        out = out.withColumns({lk: F.coalesce(col(lk), col(renamed[rk])) for lk, rk in pairs.items()})
    return out.drop(*renamed.values())


def collect_ordered(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    order: Sequence[Column],
    name: str,
) -> DataFrame:
    """One list per key, ordered by ``order``; duplicates and nulls kept.

    Values travel inside structs, which ``collect_list`` never drops, and
    are sorted once per group after the map-side partial merge.
    """
    keyed = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], value.alias("v"))
    return df.groupBy(*[col(k) for k in keys]).agg(
        F.transform(F.array_sort(F.collect_list(keyed)), lambda s: s["v"]).alias(name)
    )


def names_by_count(conditions: dict[str, Column]) -> Column:
    """An aggregate: each name as often as its condition holds in the group, in the given order.

    Only counts are kept and merged, so it needs no sorted list of the group's rows.
    """
    return F.flatten(F.array(*[F.array_repeat(F.lit(name), F.count_if(holds).cast("int")) for name, holds in conditions.items()]))


def attach_group_list(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    order: Sequence[Column],
    name: str,
) -> DataFrame:
    """Give every row its whole group's ordered list, keeping all rows.

    Aggregates the list once per group, then joins it back on the keys
    (null-safe), instead of a window that would sort every row of a group.
    """
    lists = collect_ordered(df, keys, value, order, name)
    return join_null_safe(df, lists, list(keys), "left")


def by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join (``left_semi``, ``left_anti``) of wide rows with a one-column table of keys.

    Up to ``BROADCAST_KEYS`` distinct keys go to the rows, which then stay where
    they are; more are joined by a shuffle.
    """
    return rows.join(counted_keys(keys), keys.columns, how)


def counted_keys(keys: DataFrame) -> DataFrame:
    """The distinct keys, computed now, and broadcast by a join if they are no more than ``BROADCAST_KEYS``."""
    distinct = keys.distinct().transform(stored)
    few = distinct.count() <= BROADCAST_KEYS
    return F.broadcast(distinct) if few else distinct
