"""The register history matches a release-by-release replay on small hand-built releases."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from regforge.plans.meat_sql import FLAG_COLUMNS
from regforge.sources.tables import read_table
from regforge.streaming.register_history import (
    ESTABLISHMENT,
    RELEASED,
    establishment_register_history,
    observations_of,
    register_history_of,
    registers_of,
    release_times_of,
)


def t(day):
    return dt.datetime(2018, 1, day)


# Observations (establishment, kind, a, b, release time), made up for the test. Establishment E1
# releases on days 1, 2, 3, 5, 8; E2 on days 2, 4, 6. Covered: an unchanged run, a change and a
# change back, an entry missing from one release and listed again, a null attribute, a repeated
# observation, an entry first listed in a later release, and one still current at the end.
OBS = [
    ("E1", 1, "x", "p", t(1)), ("E1", 1, "x", "p", t(2)), ("E1", 1, "y", "p", t(3)),
    ("E1", 1, "x", "p", t(5)), ("E1", 1, "x", "p", t(5)), ("E1", 1, "x", "p", t(8)),
    ("E1", 2, "x", None, t(1)), ("E1", 2, "x", None, t(3)), ("E1", 2, "x", None, t(5)),
    ("E1", 3, "z", "q", t(5)),
    ("E2", 1, None, None, t(2)), ("E2", 1, None, None, t(4)), ("E2", 1, "w", None, t(6)),
    ("E2", 2, "v", "r", t(2)),
]


def replay(obs):
    """Walk each establishment's releases in time order and cut versions where the entry changes."""
    obs = set(obs)
    releases = defaultdict(set)
    state = defaultdict(dict)
    for est, kind, a, b, when in obs:
        releases[est].add(when)
        state[(est, kind)][when] = (a, b)
    out = set()
    for (est, kind), listed in state.items():
        current = None
        for when in sorted(releases[est]):
            attrs = listed.get(when)
            if current is not None and attrs == current[0]:
                continue
            if current is not None:
                out.add((est, kind, *current[0], current[1], when))
                current = None
            if attrs is not None:
                current = (attrs, when)
        if current is not None:
            out.add((est, kind, *current[0], current[1], None))
    return out


def test_history_matches_replay(spark):
    df = spark.createDataFrame(OBS, "est string, kind int, a string, b string, t timestamp")
    hist = register_history_of(df, key=("est", "kind"), attributes=("a", "b"), snapshot=("est",), time="t")
    got = {(r["est"], r["kind"], r["a"], r["b"], r["start_time"], r["end_time"]) for r in hist.collect()}
    assert hist.count() == len(got)
    assert got == replay(OBS)


def test_release_times_are_those_of_the_observations(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        meat, codes = (read_table(spark, f"{data_dir}/{folder}", t) for t in ("meat_audits", "audit_codes"))
        registers = registers_of(meat, codes)
        want = {tuple(r) for r in observations_of(meat, *registers).select(ESTABLISHMENT, RELEASED).distinct().collect()}
        got = [tuple(r) for r in release_times_of(meat).collect()]
        assert len(got) == len(set(got))
        assert set(got) == want


@pytest.fixture
def download(spark, tmp_path):
    """A folder with a download of audits, made up for the test: repeated, without a number, and without operations."""
    columns = ("ApprovalNumber", "TradingName", "County", "Activity", *FLAG_COLUMNS, "AuditDate", "AuditFrequency", "Outcome", "NextAuditDueDate")
    rows = []
    for i in range(120):
        cells = {"ApprovalNumber": (None, "1", " 2", "3", "NA")[i % 5], "TradingName": "ab"[i % 7 == 0], "County": "xy"[i % 2], "Activity": ("CP", "CP SH", "??", None)[i % 4]}
        cells |= {"RSL": ("Yes", "No")[i % 3 == 0], "Egg": ("Yes ", None)[i % 2], "AuditDate": "1/2/2018", "Outcome": ("Good", None)[i % 11 == 0]}
        rows.append((*[cells.get(c) for c in columns], t(1 + i // 5 % 20)))
    schema = ", ".join(f"{c} string" for c in columns) + ", ReleasedAt timestamp"
    spark.createDataFrame(rows + rows[:9], schema).write.parquet(f"{tmp_path}/meat_audits.parquet")
    codes = [("Activity", "CP", "Cutting"), ("Activity", "SH", "Slaughter"), ("Operation", "RSL", "Red"), ("Operation", "Egg", "Eggs")]
    spark.createDataFrame(codes, "Field string, Code string, Name string").write.parquet(f"{tmp_path}/audit_codes.parquet")
    return str(tmp_path)


def test_history_of_a_download_is_that_of_its_observations(spark, download):
    meat, codes = (read_table(spark, download, t) for t in ("meat_audits", "audit_codes"))
    want = register_history_of(observations_of(meat, *registers_of(meat, codes)), releases=release_times_of(meat))
    got = establishment_register_history(spark, download)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


def test_entries_of_an_establishment_are_not_shuffled_one_by_one(spark, download):
    history = establishment_register_history(spark, download)
    history.collect()
    plan = history._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Exchange hashpartitioning(approved-meat-establishment" in plan
    named = [x for x in re.findall(r"Exchange hashpartitioning\([^\n]*", plan) if "meat-establishment-operation" in x]
    assert not named
