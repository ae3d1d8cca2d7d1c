"""Reusable operators, checked against brute force on small inputs."""

from collections import Counter, deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regforge.operators.graph import ancestors, cycle_members
from regforge.operators.ids import assign_ids
from regforge.operators.profile import top_values, value_counts
from regforge.operators.relate import attach_group_list, collect_ordered, join_null_safe
from regforge.operators.reshape import melt, nest_rows, split_rows, unnest_rows

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.integers(-50, 50), min_size=0, max_size=60, unique=True), st.integers(1, 7))
def test_assign_ids_gap_free_in_order(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(partitions)
    rows = assign_ids(df, [F.col("v")], 11, "id", partitions=partitions).collect()
    got = sorted((r["id"], r["v"]) for r in rows)
    assert got == list(zip(range(11, 11 + len(values)), sorted(values)))


def test_assign_ids_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "name string")
    got = {r["name"]: r["id"] for r in assign_ids(df, [F.asc_nulls_last("name")], 1).collect()}
    assert got == {"a": 1, "b": 2, None: 3}


def test_join_null_safe_matches_null(spark):
    left = spark.createDataFrame([(None, 1), ("k", 2), ("z", 3)], "key string, a int")
    right = spark.createDataFrame([(None, "n"), ("k", "m")], "key string, b string")
    got = sorted(join_null_safe(left, right, ["key"], "inner").collect(), key=lambda r: r["a"])
    assert [(r["key"], r["a"], r["b"]) for r in got] == [(None, 1, "n"), ("k", 2, "m")]
    anti = join_null_safe(left, right, ["key"], "left_anti").collect()
    assert [r["a"] for r in anti] == [3]


def test_collect_ordered_keeps_nulls_and_duplicates(spark):
    df = spark.createDataFrame([("a", 3, "z"), ("a", 1, None), ("a", 2, "z"), ("b", 1, "y")], "k string, o int, v string")
    got = {r["k"]: r["vs"] for r in collect_ordered(df, ["k"], F.col("v"), [F.col("o")], "vs").collect()}
    assert got == {"a": [None, "z", "z"], "b": ["y"]}
    attached = attach_group_list(df, ["k"], F.col("v"), [F.col("o")], "vs")
    assert attached.count() == 4


def test_nest_unnest_round_trip(spark):
    rows = [("a", "x", None), ("a", "x", None), ("b", "y", "1"), (None, "z", "2")]
    df = spark.createDataFrame(rows, "k string, p string, q string")
    nested = nest_rows(df, ["k"], "items", size_col="n")
    sizes = {r["k"]: r["n"] for r in nested.collect()}
    assert sizes == {"a": 2, "b": 1, None: 1}
    back = unnest_rows(nested.drop("n"), "items")
    assert Counter(map(tuple, back.select("k", "p", "q").collect())) == Counter(rows)


def test_melt_and_split(spark):
    df = spark.createDataFrame([("r1", "a, b", None)], "id string, c1 string, c2 string")
    long = melt(df, ["id"], ["c1", "c2"], "col", "val")
    assert sorted(map(tuple, long.collect()), key=str) == sorted([("r1", "c1", "a, b"), ("r1", "c2", None)], key=str)
    pieces = split_rows(long.where(F.col("val").isNotNull()), "val", ", ", position_col="pos")
    assert sorted((r["pos"], r["val"]) for r in pieces.collect()) == [(0, "a"), (1, "b")]


def test_value_counts_null_bucket(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None)], "p string, q string")
    got = {(r["column_name"], r["value"]): r["n"] for r in value_counts(df, ["p", "q"], null_bucket=True).collect()}
    assert got == {("p", "a"): 2, ("p", None): 0, ("q", "x"): 1, ("q", None): 1}


def test_top_values_breaks_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", None, None, None]], "v string")
    got = [(r["rank"], r["value"], r["n"]) for r in top_values(df, ["v"], 2).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


def brute_ancestors(edges):
    parents = {}
    for a, b in edges:
        parents.setdefault(a, set()).add(b)
    out = {}
    for start in parents:
        seen = {}
        queue = deque((p, 1) for p in parents[start])
        while queue:
            node, d = queue.popleft()
            if node in seen:
                continue
            seen[node] = d
            queue.extend((p, d + 1) for p in parents.get(node, ()))
        for node, d in seen.items():
            out[(start, node)] = d
    return out


@SLOW
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=25))
def test_ancestors_match_breadth_first_search(spark, edges):
    df = spark.createDataFrame([("h", str(a), str(b)) for a, b in edges], "h string, c string, p string")
    got = {(r["c"], r["ancestor"]): r["distance"] for r in ancestors(df, ["h"], "c", "p").collect()}
    assert got == {(str(a), str(b)): d for (a, b), d in brute_ancestors(set(edges)).items()}


def brute_cycles(parent):
    on_cycle = set()
    for start in parent:
        node, steps = parent.get(start), 0
        while node is not None and steps <= len(parent):
            if node == start:
                on_cycle.add(start)
                break
            node, steps = parent.get(node), steps + 1
    return on_cycle


@SLOW
@given(st.dictionaries(st.integers(0, 15), st.integers(0, 15), max_size=16))
def test_cycle_members_match_walks(spark, parent):
    df = spark.createDataFrame([(str(a), str(b)) for a, b in parent.items()], "x string, p string")
    got = {r["x"] for r in cycle_members(df, "x", "p").collect()}
    assert got == {str(n) for n in brute_cycles(parent)}


def test_full_join_keeps_the_key_of_right_rows(spark):
    left, right = spark.createDataFrame([(1, "a")], "k int, l string"), spark.createDataFrame([(1, "b"), (2, "c")], "k int, r string")
    assert sorted(map(tuple, join_null_safe(left, right, ["k"], "full").collect())) == [(1, "a", "b"), (2, None, "c")]
