"""Column expressions, checked on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regforge.functions.dates import parse_day_first
from regforge.functions.linked_data import decode_items, first_iri, iri_code, iri_suffix_code, strip_brackets
from regforge.functions.sections import facility_of, is_section_header, part_of, section_of
from regforge.functions.text import (
    before_marker,
    clean_cell,
    composite_key,
    split_on,
    squash_unicode_space,
    trim_unicode,
)


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, cleaned",
    [(" x\t", "x"), ("", None), ("  ", None), ("NA", None), (" NA ", None), ("na", "na"), (None, None), (" x", " x")],
)
def test_clean_cell(spark, raw, cleaned):
    assert one(spark, clean_cell, raw) == cleaned


def test_trim_unicode_strips_no_break_space(spark):
    assert one(spark, trim_unicode, "  Bovine\t ") == "Bovine"
    assert one(spark, trim_unicode, "Farmed Deer") == "Farmed Deer"


def test_squash_unicode_space(spark):
    assert one(spark, squash_unicode_space, "Wild  Boar") == "Wild Boar"


def test_split_keeps_empty_pieces(spark):
    assert one(spark, lambda c: split_on(c, ", "), "a, , b, ") == ["a", "", "b", ""]
    assert one(spark, lambda c: split_on(c, "."), "a.b") == ["a", "b"]


def test_before_marker(spark):
    assert one(spark, lambda c: before_marker(c, " ("), "Slaughterhouse (Poultry) (x)") == "Slaughterhouse"
    assert one(spark, lambda c: before_marker(c, " ("), "Cold Store") == "Cold Store"


def test_composite_key_spells_null(spark):
    df = spark.createDataFrame([("A-0", "CS", None)], "a string, b string, c long")
    assert df.select(composite_key(F.col("a"), F.col("b"), F.col("c"))).first()[0] == "A-0:CS:NA"


@pytest.mark.parametrize(
    "header, part, section",
    [
        ("PartASectionIUngulates", "A", "A-I"),
        ("PartASectionIIPoultry", "A", "A-II"),
        ("PartASectionXVIHoney", "A", "A-XVI"),
        ("PartASection0General", "A", "A-0"),
        ("PartBSectionISprouts", "B", "B-I"),
        ("PartASectionIV", "A", "A-I"),
        ("PartA", "A", "A-NA"),
    ],
)
def test_section_of(spark, header, part, section):
    assert one(spark, part_of, header) == part
    assert one(spark, section_of, header) == section


def test_section_headers_exclude_rollups():
    assert is_section_header("PartASectionIUngulates")
    assert is_section_header("partBSectionX")
    assert not is_section_header("PartAAllSections")
    assert not is_section_header("Species")


@pytest.mark.parametrize(
    "item, code",
    [
        ("SH (Slaughterhouse)", "SH"),
        ("cs  (Cold Store)", "cs"),
        ("CP", None),
        ("CS(Cold Store)", "Cold"),
        ("CS (Cold Store)", "Cold"),
        ("RW(Re-wrapping)", None),
        ("", None),
    ],
)
def test_facility_of(spark, item, code):
    assert one(spark, facility_of, item) == code


@pytest.mark.parametrize(
    "text, date",
    [
        ("3/2/2017", dt.date(2017, 2, 3)),
        ("03/02/2017", dt.date(2017, 2, 3)),
        ("3-Feb-2017", dt.date(2017, 2, 3)),
        ("03.02.17", dt.date(2017, 2, 3)),
        ("3 February 2017", dt.date(2017, 2, 3)),
        ("3-2-2017", dt.date(2017, 2, 3)),
        ("3 FEB 99", dt.date(1999, 2, 3)),
        ("1/1/68", dt.date(2068, 1, 1)),
        ("1/1/69", dt.date(1969, 1, 1)),
        ("29/02/2016", dt.date(2016, 2, 29)),
        ("31/02/2017", None),
        ("29/02/2017", None),
        ("1/13/2017", None),
        ("TBC", None),
        ("n/a", None),
        ("2017-02-03", None),
        ("3 Sept 2017", None),
        ("3/2/2017.", None),
        ("3/2/2017\n", None),
        (None, None),
    ],
)
def test_parse_day_first(spark, text, date):
    assert one(spark, parse_day_first, text) == date


def test_decode_items(spark):
    # Made-up cell in the export's syntax: a literal holding an apostrophe and a pipe.
    cell = "<http://x/a>|'Farmer's | cheese'@en-GB|skos:Concept|plain text||'x'@fr"
    got = [tuple(r) for r in one(spark, decode_items, cell)]
    assert got == [
        ("iri", "http://x/a", None),
        ("literal", "Farmer's | cheese", "en-GB"),
        ("name", "skos:Concept", None),
        ("text", "plain text", None),
        ("literal", "x", "fr"),
    ]


def test_iri_helpers(spark):
    iri = "<https://codes.example.org/foodtype/id/0004X>"
    assert one(spark, iri_code, iri) == "0004X"
    assert one(spark, iri_suffix_code, iri) == "0004X"
    assert one(spark, strip_brackets, iri) == iri[1:-1]
    assert one(spark, strip_brackets, "plain") == "plain"
    assert one(spark, first_iri, "'a'@en|<u/b>|<u/c>") == "<u/b>"
    assert one(spark, first_iri, "'a'@en") is None
