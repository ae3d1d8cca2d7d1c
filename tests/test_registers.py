"""Registers and comparisons on small downloads, whose rows are made up for the tests."""

import datetime as dt
import re

import pytest

from regforge.operators.graph import distances_to
from regforge.plans import both, food, meat, taxonomy
from regforge.plans.both_sql import COMPANY_ENTRIES
from regforge.plans.food_sql import FOOD_APPROVAL_ENTRIES, SECTION_COLUMNS, SPECIES_FLAG_COLUMNS
from regforge.plans.meat_sql import FLAG_COLUMNS
from regforge.sources.delimited import read_escaped, write_escaped
from regforge.sources import tables
from regforge.sources.tables import read_table
from tests.compare import diff, duck, duck_rows, spark_rows

MEAT = ("ApprovalNumber", "Activity", *FLAG_COLUMNS, "AuditDate", "NextAuditDueDate")
FOOD = ("AppNo", *SECTION_COLUMNS, "Species", *SPECIES_FLAG_COLUMNS)


@pytest.fixture
def downloads(spark, tmp_path):
    """Write tables of text columns from dicts of their filled cells; gives their folder."""

    def write(**tables):
        for name, (columns, rows) in tables.items():
            data = [tuple(row.get(c) for c in columns) for row in rows]
            schema = ", ".join(f"{c} string" for c in columns)
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_lists_keep_repeated_rows_together_by_cell(spark, downloads):
    row = {"AppNo": "1", "PartASectionIUngulates": "SH (a), CP (b)", "Species": "Ovine, Bovine", "Bovine": "Yes", "Ovine": "Yes"}
    rows = [row, {"AppNo": "1", "PartASectionIUngulates": "CP (b)"}, row, {"AppNo": "2", "Species": "Equine", "Equine": "Yes"}, {"AppNo": None, "PartASectionIUngulates": "CP"}]
    base = downloads(food_approvals=(FOOD, rows))
    assert [tuple(r) for r in food.approval_lists(spark, base).collect()] == [
        ("1", ["Ovine", "Bovine"] * 2, ["CP", "SH", "CP", "SH", "CP"])
    ]
    flagged = {r["AppNo"]: tuple(r)[1:] for r in food.flag_species_lists(spark, base).collect()}
    assert flagged == {
        "1": ("both", ["Bovine", "Bovine", "Ovine", "Ovine"], ["CP", "SH", "CP", "SH", "CP"]),
        "2": ("only_species", ["Equine"], None),
        None: ("only_facility", None, [None]),
    }


def test_operations_stand_in_column_order_on_every_row(spark, downloads, monkeypatch):
    monkeypatch.setattr(meat, "LIST_PART", 2)
    row = {"ApprovalNumber": "1", "Activity": "SH", "RSL": "Yes", "Egg": "Pending", "PSL": "No"}
    rows = [row, {"ApprovalNumber": "1", "Activity": "SH", "PSL": " Yes"}, row, {"Activity": "CP", "RSL": "No"}, {"Egg": "yes"}]
    got = sorted(map(tuple, meat.operations_per_approval(spark, downloads(meat_audits=(MEAT, rows))).collect()), key=str)
    whole = ["RSL", "RSL", "PSL", "Egg", "Egg"]
    assert got == sorted([*[("1", "SH", name, whole) for name in whole], (None, None, "Egg", ["Egg"])], key=str)


def test_next_audit_is_the_earliest_later_one(spark, downloads):
    rows = [("1", "1/1/2017", "1/6/2017"), ("1", "1/1/2017", "1/6/2017"), ("1", "1/1/2017", "1/7/2017"), ("1", "5 June 2017", "TBC"),
            ("1", "1/1/2019", "1/1/2020"), ("2", "2/1/2017", "1/6/2017"), (None, "1/1/2017", "1/6/2017"), ("2", "31/02/2018", "1/6/2017")]
    rows = [dict(zip(("ApprovalNumber", "AuditDate", "NextAuditDueDate"), r)) for r in rows]
    got = {tuple(r) for r in meat.audit_due_dates(spark, downloads(meat_audits=(MEAT, rows))).collect()}
    day = dt.date
    assert got == {
        ("1", day(2017, 1, 1), day(2017, 6, 1), day(2017, 6, 5), 4), ("1", day(2017, 1, 1), day(2017, 7, 1), day(2017, 6, 5), -26),
        ("1", day(2019, 1, 1), day(2020, 1, 1), None, None), ("2", day(2017, 1, 2), day(2017, 6, 1), None, None),
    }


def test_audits_and_approvals_are_compared_by_code(spark, downloads):
    audits = [{"ApprovalNumber": " 1", "Activity": "SH CP CP"}, {"ApprovalNumber": "1", "Activity": "sh XX"}, {"Activity": "CS"}]
    approvals = [{"AppNo": "1", "PartASectionIUngulates": "SH (a), PP (b)"}, {"AppNo": "2", "PartBSectionISprouts": "CS (c)"}]
    base = downloads(meat_audits=(MEAT, audits), food_approvals=(FOOD, approvals))
    got = sorted(map(tuple, both.audit_approval_reconciliation(spark, base).collect()))
    assert got == [("1", "CP", True, False), ("1", "SH", True, True), ("2", "CS", False, True)]


def test_species_sources_are_compared_without_case_and_space(spark, downloads):
    rows = [{"AppNo": "1", "Species": "wild\u00a0Boar, Ratite, \u00a0", "WildBoar": "Yes"}, {"AppNo": "1", "Rabbit": "No"}, {"AppNo": "2", "Ratite": "Yes"}]
    got = sorted(map(tuple, food.species_source_differences(spark, downloads(food_approvals=(FOOD, rows))).collect()))
    assert got == [("1", "rabbit", "flag_only"), ("1", "ratite", "list_only"), ("2", "ratite", "flag_only")]


def test_spellings_of_a_company_are_one_entry(spark, downloads):
    audits = [("1", "Quill Farm  LIMITED"), ("1", "Quill Farm Ltd"), ("2", "Quill Farm Ltd"), (None, "quill farm ltd"), ("3", "Limited Quill"), ("4", "\u00a0")]
    approvals = [("2", "quill\u00a0farm limited"), ("5", "Quill Farm  LIMITED"), (None, "Other")]
    base = downloads(
        meat_audits=(("ApprovalNumber", "TradingName"), [dict(zip(("ApprovalNumber", "TradingName"), r)) for r in audits]),
        food_approvals=(("AppNo", "TradingName"), [dict(zip(("AppNo", "TradingName"), r)) for r in approvals]),
    )
    register = both.company_register(spark, base).collect()
    assert sorted(tuple(r)[1:3] for r in register) == [("Limited Quill", 1), ("Other", 0), ("Quill Farm  LIMITED", 3)]
    assert len({r["company"] for r in register} - {None}) == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_companies_match_reference_sql(spark, data_dir, folder):
    register = both.company_register(spark, f"{data_dir}/{folder}")
    keys = [r["company"] for r in register.collect()]
    assert None not in keys and len(keys) == len(set(keys))
    got, want = spark_rows(register.drop("company")), duck_rows(duck(f"{data_dir}/{folder}"), COMPANY_ENTRIES)
    assert got == want, diff(got, want)


def test_authority_comes_from_the_number_or_else_the_place(spark, downloads):
    audit = ("ApprovalNumber", "Town", "County")
    audits = [("1", "Ayle", "Kent"), ("1", "Ayle", "Kent"), ("2", "Ayle", "Kent"), ("3", "Ayle", None), ("4", None, "Kent"), ("5", "Brook", None), (None, "Ayle", "Kent")]
    approval = ("AppNo", "Town", "County", "GeographicLocalAuthority")
    approvals = [("1", "X", "Y", "north"), ("2", "Ayle", "Kent", "south"), ("2", "X", "Y", "east"), ("9", "Ayle", "Kent", None), ("8", None, "Kent", "west"), ("7", "Brook", None, "west")]
    base = downloads(meat_audits=(audit, [dict(zip(audit, r)) for r in audits]), food_approvals=(approval, [dict(zip(approval, r)) for r in approvals]))
    assert {tuple(r) for r in both.establishment_local_authorities(spark, base).collect()} == {
        ("1", "Ayle", "Kent", "north", "number"), ("2", "Ayle", "Kent", "south", "place"), ("3", "Ayle", None, None, None),
        ("4", None, "Kent", None, None), ("5", "Brook", None, "west", "place"),
    }


def test_withheld_addresses_stay_private_on_all_rows_of_a_number(spark, downloads):
    columns = (*FOOD, "TradingName", "Address1", "Address2", "Address3", "Town", "County", "Postcode", "X", "Y", "GeographicLocalAuthority", "AddressWitheld")
    place = {"Address1": "1 Low Road", "Town": "Ayle", "Postcode": "ZZ1", "X": "1", "Y": "2"}
    rows = [
        {"AppNo": "1", **place, "AddressWitheld": "Yes"}, {"AppNo": " 1", **place, "TradingName": "b"}, {"AppNo": "DH 003", **place},
        {"AppNo": "2", **place, "AddressWitheld": "No", "PartASectionIUngulates": "SH (a), CP (b), SH (c), XX"}, {**place}, {**place, "AddressWitheld": "?"},
    ]
    got = {(r["AppNo"], r["TradingName"], r["address"], r["X"], *r["activities"]) for r in food.public_food_establishments(spark, downloads(food_approvals=(columns, rows))).collect()}
    where = "1 Low Road, Ayle"
    assert got == {("1", None, None, None), ("1", "b", None, None), ("2", None, where, "1", "A-I:CP", "A-I:SH"), (None, None, where, "1"), (None, None, None, None)}


ODD_TEXTS = ["NA", "", None, "\\NA", "a\tb", 'the "Old" farm', '"', "a\nb\r\n", "\\", "\\t", "\\\\t\t", " x ", "\0", "\\0", "#", "é\u2028"]


def test_escaped_files_give_back_every_text(spark, tmp_path):
    rows = [(i, text, None if i % 2 else dt.date(2020, 1, 1)) for i, text in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame(rows, "id long, `the-name` string, day date")
    write_escaped(table, str(tmp_path / "t"))
    assert sorted(map(tuple, read_escaped(spark, str(tmp_path / "t"), table.schema).collect())) == rows


def test_published_registers_keep_odd_names(spark, downloads, tmp_path):
    rows = [{"AppNo": "1", "PartASectionIUngulates": "SH (a), CP (b)", "Species": 'x, NA, a\tb, "q'}, {"AppNo": "2", "PartASectionIUngulates": "SH (a)"}]
    base = downloads(food_approvals=(FOOD, rows))
    got = sorted(map(tuple, food.publish_food_registers(spark, base).collect()))
    names = {11: "x", 12: "NA", 13: "a\tb", 14: '"q'}
    assert got == [("A-I:CP:NA", "A-I", "CP", None, None), *[(f"A-I:SH:{i}", "A-I", "SH", i, n) for i, n in names.items()]]
    entries = food.food_approval_register(spark, base).collect()
    assert {(r["approval_number"], r["food_category"]) for r in entries} == {("1", r[0]) for r in got}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approval_entries_have_unique_keys(spark, data_dir, folder):
    register = food.food_approval_register(spark, f"{data_dir}/{folder}")
    keys = [r["food_approval"] for r in register.collect()]
    assert None not in keys and len(keys) == len(set(keys))
    got, want = spark_rows(register.drop("food_approval")), duck_rows(duck(f"{data_dir}/{folder}"), FOOD_APPROVAL_ENTRIES)
    assert got == want, diff(got, want)


def test_incremental_register_keeps_published_ids(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    before = food.flag_species_register_of(read_table(spark, base, "food_approvals", position=True))
    previous = {r["name"]: r["food-species"] for r in before.collect()}
    refreshed = {r["name"]: r["food-species"] for r in food.species_register_incremental(spark, base).collect()}
    added = sorted(i for n, i in refreshed.items() if n not in previous)
    assert all(refreshed[n] == i for n, i in previous.items()) and added
    assert added == list(range(max(previous.values()) + 1, max(previous.values()) + 1 + len(added)))


def test_marks_spread_by_the_fewest_links(spark):
    # a -> b -> c -> a is a cycle; d links to both c and x; x is marked but links nowhere.
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "c"), ("d", "x"), ("e", "d"), ("e", "d")], "n string, p string")
    marks = spark.createDataFrame([("c", 1), ("x", 1), ("x", 2), ("x", 2)], "n string, m int")
    got = sorted(tuple(r) for r in distances_to(links, marks, "n", "p", "m").collect())
    assert got == [("a", 1, 2), ("b", 1, 1), ("c", 1, 0), ("d", 1, 1), ("d", 2, 1), ("e", 1, 2), ("e", 2, 2), ("x", 1, 0), ("x", 2, 0)]
    assert distances_to(links, marks.limit(0), "n", "p", "m").count() == 0


def test_food_types_and_their_allergens(spark):
    rows = [("<u/A>", None, "'Nuts'@en|'Noix'@fr", "2019-02-29"), ("<u/B>", "<u/A>", "'Noix'@fr|'Oak''s | nut'@en", "2019-02-28"), ("<u/C>", "<u/gone>", None, None), ("<u/B>", "<u/A>", "'Noix'@fr|'Oak''s | nut'@en", "2019-02-28")]
    concepts = spark.createDataFrame(rows, "iri string, skos_broader string, skos_pref_label string, foodtype_valid_from string")
    register = sorted(tuple(r)[:4] for r in taxonomy.food_type_register_of(concepts).collect())
    assert register == [("A", "Nuts", None, None), ("B", "Oak''s | nut", "A", dt.date(2019, 2, 28)), ("C", None, None, None)]
    allergens = spark.createDataFrame([("<v/1>", "<u/A>|<u/gone>"), ("<v/2>", "text"), ("<v/3>", "<u/B>")], "iri string, def_related_food_types string")
    found = sorted(map(tuple, taxonomy.food_type_allergens_of(concepts, allergens).collect()))
    assert found == [("u/A", "v/1", 0), ("u/B", "v/1", 1), ("u/B", "v/3", 0), ("u/C", "v/1", 1)]


@pytest.mark.parametrize(
    "query, key",
    [(both.establishment_local_authorities, "ApprovalNumber"), (food.food_approval_register, "AppNo"), (meat.operations_per_approval, "ApprovalNumber")],
)
def test_tasks_grow_with_the_rows_that_are_grouped(spark, downloads, monkeypatch, query, key):
    monkeypatch.setattr(tables, "TASK_ROWS", 10)
    monkeypatch.setattr(food, "stored", lambda df: df)
    audits = [{"ApprovalNumber": str(i), "Activity": "CP", "RSL": "Yes", "Town": "a"} for i in range(200)]
    approvals = [{"AppNo": str(i), "PartASectionIUngulates": "SH, CP", "Species": "Ovine", "Town": "a"} for i in range(200)]
    place = ("Town", "County")
    base = downloads(meat_audits=((*MEAT, *place), audits), food_approvals=((*FOOD, *place, "GeographicLocalAuthority"), approvals))
    plan = query(spark, base)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(rf"Exchange hashpartitioning\({key}#\d+[^)]*, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt and set(dealt) == {"20"}
