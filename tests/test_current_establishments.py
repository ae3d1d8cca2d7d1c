"""The list of current establishments, over whole downloads and release by release."""

import datetime as dt

import pytest

from regforge.plans.meat_sql import FLAG_COLUMNS
from regforge.streaming.current_establishments import (
    current_establishments,
    entries_of,
    last_version,
    latest_of,
    read_list,
    start_current_list_stream,
    update_list,
)
from regforge.streaming.current_establishments_sql import CURRENT_ESTABLISHMENTS
from tests.compare import diff, duck, duck_rows, spark_rows

TEXTS = ("ApprovalNumber", "TradingName", "Town", "County", "Activity", *FLAG_COLUMNS, "NextAuditDueDate", "Outcome")
SCHEMA = ", ".join(f"{c} string" for c in TEXTS) + ", ReleasedAt timestamp"


def audits(spark, day, *rows):
    """Made-up audit rows of one release."""
    return spark.createDataFrame([(*(row.get(c) for c in TEXTS), dt.datetime(2019, 1, day)) for row in rows], SCHEMA)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_list_matches_reference_sql(spark, data_dir, folder):
    got = spark_rows(current_establishments(spark, f"{data_dir}/{folder}"))
    want = duck_rows(duck(f"{data_dir}/{folder}"), CURRENT_ESTABLISHMENTS)
    assert got == want, diff(got, want)


def test_each_release_updates_the_list(spark, tmp_path):
    """Made-up releases, one after the other; the third arrives late."""
    downloads, path, progress = (str(tmp_path / name) for name in ("downloads", "list", "progress"))

    def release(day, *rows):
        audits(spark, day, *rows).coalesce(1).write.mode("append").parquet(downloads)
        start_current_list_stream(spark, downloads, path, progress).awaitTermination()
        return {(r["ApprovalNumber"], r["TradingName"], *r["operations"], r["released"].day) for r in last_version(spark, path).collect()}

    first = {"ApprovalNumber": "1", "TradingName": "a", "Egg": "Yes", "RSL": "Yes"}
    assert release(5, first, first, {"ApprovalNumber": "2"}, {"TradingName": "no number"}) == {("1", "a", "RSL", "Egg", 5), ("2", None, 5)}
    assert release(7, {"ApprovalNumber": "1"}, {"ApprovalNumber": "1", "TradingName": "b"}) == {("1", None, 7), ("1", "b", 7), ("2", None, 5)}
    late = release(6, first, {"ApprovalNumber": "2", "Egg": "yes"}, {"ApprovalNumber": "3"})
    assert late == {("1", None, 7), ("1", "b", 7), ("2", None, 6), ("3", None, 6)}


def test_only_a_version_that_was_stored_again_is_shuffled_when_read(spark, tmp_path):
    path, unmarked = f"{tmp_path}/list", f"{tmp_path}/unmarked"
    rows = audits(spark, 5, {"ApprovalNumber": "1", "Egg": "Yes"}, {"ApprovalNumber": "1", "Egg": " Yes"}, {"ApprovalNumber": "2"})
    update_list(path)(rows, 0)
    assert "Exchange" not in plan(read_list(spark, path, 0)) and read_list(spark, path, 0).count() == 2
    update_list(path)(rows, 0)
    assert spark.read.parquet(path).count() == 4 and last_version(spark, path).count() == 2
    # Lists from before writes were marked.
    spark.read.parquet(path).drop("_write").write.partitionBy("_batch").parquet(unmarked)
    assert last_version(spark, unmarked).count() == 2
    update_list(unmarked)(rows, 1)
    assert sorted((r["ApprovalNumber"], *r["operations"]) for r in last_version(spark, unmarked).collect()) == [("1", "Egg"), ("2",)]


def test_operations_get_their_names_after_the_shuffle(spark):
    rows = audits(spark, 5, {"ApprovalNumber": "1", "Egg": "Yes", "RSL": "Yes"})
    latest = latest_of(entries_of(rows), list(FLAG_COLUMNS))
    assert latest.first()["operations"] == ["RSL", "Egg"]
    above, below = plan(latest).split("== Initial Plan ==")[0].split("Exchange hashpartitioning")
    assert "array" in above and "array" not in below


def test_empty_download_gives_an_empty_list(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/sf0.001/meat_audits.parquet").limit(0).write.parquet(f"{tmp_path}/meat_audits.parquet")
    assert current_establishments(spark, str(tmp_path)).count() == 0
