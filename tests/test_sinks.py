"""Register sink and delimited source round trips."""

import pytest
from pyspark.sql import functions as F

from regforge.sources.delimited import read_delimited, write_register


@pytest.mark.parametrize("token", ["", "NA"])
def test_register_round_trip(spark, tmp_path, token):
    df = spark.createDataFrame([(11, "Bovine", None), (12, " Wild  Boar ", None)], "id long, name string, d date")
    out = str(tmp_path / f"reg{token or 'empty'}")
    assert write_register(df, out, null_token=token, single_file=True) is df
    lines = open(next(p for p in (tmp_path / f"reg{token or 'empty'}").iterdir() if p.name.startswith("part-"))).read().splitlines()
    assert lines[0] == "id\tname\td"
    assert lines[1] == f"11\tBovine\t{token}"
    assert lines[2] == f"12\t Wild  Boar \t{token}"
    back = read_delimited(spark, out, sep="\t", quoted=False, clean=True)
    assert sorted((r["id"], r["d"]) for r in back.collect()) == [("11", None), ("12", None)]


def test_read_csv_keeps_text_and_nulls(spark, tmp_path):
    path = tmp_path / "src.csv"
    # Made-up download: quoted comma, doubled quote, NA and blank cells.
    path.write_text('AppNo,Name,Species\n007,"Smith, ""J""",NA\n TH 1 ,, Bovine \n')
    df = read_delimited(spark, str(path))
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("007", 'Smith, "J"', None), ("TH 1", None, "Bovine")]
    assert dict(df.dtypes)["AppNo"] == "string"
    assert df.where(F.col("AppNo") == "007").count() == 1


def test_register_quotes_tabs_and_quotes(spark, tmp_path):
    # Made-up names that hold the separator and the quote.
    names = ["a\tb", 'the "Old" farm', "plain"]
    write_register(spark.createDataFrame([(n,) for n in names], "name string"), str(tmp_path / "reg"))
    back = read_delimited(spark, str(tmp_path / "reg"), sep="\t")
    assert sorted(r["name"] for r in back.collect()) == sorted(names)
