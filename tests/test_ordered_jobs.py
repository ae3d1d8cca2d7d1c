"""Jobs whose result depends on the download's row order, against pandas brute force."""

from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from regforge.plans import food, meat
from regforge.streaming.register_history import ENTRY_ATTRIBUTES, ENTRY_KEY, establishment_register_history


def frame(data_dir, table):
    return pq.read_table(f"{data_dir}/sf0.001/{table}.parquet").to_pandas()


def clean(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    t = v.strip(" \t")
    return None if t in ("", "NA") else t


def species_items(df):
    """(row, piece, AppNo, species) following the download order."""
    out = []
    for row, (app, cell) in enumerate(zip(df["AppNo"], df["Species"])):
        cell = clean(cell)
        if cell is None:
            continue
        for pos, piece in enumerate(cell.split(", ")):
            out.append((row, pos, clean(app), piece.strip(" \t\n\r\f\v\x85\xa0                　")))
    return out


def test_species_register_first_seen(spark, data_dir):
    items = species_items(frame(data_dir, "food_approvals"))
    order = []
    for _, _, _, s in items:
        if s not in order:
            order.append(s)
    want = {s: 11 + i for i, s in enumerate(order)}
    got = {r["name"]: r["food-species"] for r in food.species_register(spark, f"{data_dir}/sf0.001").collect()}
    assert got == want


def test_approval_lists_species_order(spark, data_dir):
    items = species_items(frame(data_dir, "food_approvals"))
    lists = defaultdict(list)
    for _, _, app, s in items:
        lists[app].append(s)
    got = food.approval_lists(spark, f"{data_dir}/sf0.001").collect()
    assert got
    for r in got:
        assert r["species"] == lists[r["AppNo"]]


def test_approval_nested_expands_to_facilities_long(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    nested = food.approval_nested(spark, path).collect()
    expanded = Counter((r["AppNo"], *tuple(f)) for r in nested for f in r["facilities"])
    flat = Counter(tuple(r) for r in food.facilities_long(spark, path).collect())
    assert expanded == flat
    assert all(r["n_rows"] == len(r["facilities"]) for r in nested)


def test_operations_per_approval_lists(spark, data_dir):
    df = frame(data_dir, "meat_audits")
    flags = list(df.columns[df.columns.get_loc("RSL"): df.columns.get_loc("Egg") + 1])
    kept = []
    for row in df.itertuples(index=False):
        rec = row._asdict()
        for f in flags:
            v = clean(rec[f])
            if v is not None and v != "No":
                kept.append((clean(rec["ApprovalNumber"]), clean(rec["Activity"]), f))
    groups = defaultdict(list)
    for a, act, f in kept:
        groups[(a, act)].append(f)
    want = Counter((a, act, f, tuple(sorted(groups[(a, act)], key=flags.index))) for a, act, f in kept)
    got = Counter(
        (r["ApprovalNumber"], r["Activity"], r["operation"], tuple(r["operations"]))
        for r in meat.operations_per_approval(spark, f"{data_dir}/sf0.001").collect()
    )
    assert got == want


def test_crosstab_marks_pairs(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    marked = {(r["facility"], r["section"], r["Species"]) for r in food.facility_species_crosstab(spark, path).collect()}
    fl = {(r["AppNo"], r["facility"], r["section"]) for r in food.facilities_long(spark, path).collect()}
    sl = {(r["AppNo"], r["Species"]) for r in food.species_long(spark, path).collect()}
    apps_with_species = {a for a, _ in sl}
    want = {(f, s, sp) for a, f, s in fl for b, sp in sl if a == b}
    want |= {(f, s, None) for a, f, s in fl if a not in apps_with_species}
    apps_with_facility = {a for a, _, _ in fl}
    want |= {(None, None, sp) for a, sp in sl if a not in apps_with_facility}
    assert marked == want


def test_flag_matrix_has_the_flag_columns(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.001"
    food.facility_species_flag_matrix(spark, path).write.parquet(str(tmp_path / "matrix"))
    rows = spark.read.parquet(str(tmp_path / "matrix")).collect()
    species = [c for c in rows[0].asDict() if c not in ("facility", "section", "no_species")]
    assert (species[0], species[-1], len(species)) == ("Bovine", "WildGameBirds", 14)
    marked = {(r["facility"], r["section"], s) for r in rows for s in species if r[s] == "x"}
    fl = {(r["AppNo"], r["facility"], r["section"]) for r in food.facilities_long(spark, path).collect()}
    sl = {(r["AppNo"], r["species"]) for r in food.species_from_flags(spark, path).collect()}
    with_facility, with_species = {a for a, _, _ in fl}, {a for a, _ in sl}
    assert marked == {(f, s, sp) for a, f, s in fl for b, sp in sl if a == b} | {(None, None, sp) for a, sp in sl if a not in with_facility}
    assert {(r["facility"], r["section"]) for r in rows if r["no_species"]} == {(f, s) for a, f, s in fl if a not in with_species}


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return establishment_register_history(spark, f"{data_dir}/sf0.001").collect()


def test_history_versions_do_not_overlap(history):
    key = (*ENTRY_KEY, *ENTRY_ATTRIBUTES)
    by_key = defaultdict(list)
    for r in history:
        assert r["end_time"] is None or r["start_time"] < r["end_time"]
        by_key[tuple(r[k] for k in key)].append((r["start_time"], r["end_time"]))
    for spans in by_key.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2
        assert sum(1 for _, e in spans if e is None) <= 1
