"""Decoding of linked-data export cells.

A cell holds one item or several separated by ``|``:

* ``<http://...>`` an IRI,
* ``'text'@en`` a language-tagged literal (the text may hold apostrophes
  and even ``|``),
* ``prefix:local`` a prefixed name,
* anything else, bare text.

Everything here is a column expression (regexes and higher-order array
functions), so decoding runs in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One item: a literal that ends just before a '|' or the end of the cell,
# else the longest run without '|'.
ITEM_PATTERN = r"(?s)'.*?'@[A-Za-z0-9-]+(?=\||\z)|[^|]+"
IRI_PATTERN = r"(?s)^<(.*)>\z"
LITERAL_PATTERN = r"(?s)^'(.*)'@([A-Za-z0-9-]+)\z"
NAME_PATTERN = r"^[^\s:]+:\S+\z"

ITEM_TYPE = "struct<kind:string,value:string,lang:string>"


def split_items(cell: Column) -> Column:
    """The non-empty items of a cell, in order; null for a null cell."""
    return F.regexp_extract_all(cell, F.lit(ITEM_PATTERN), 0)


def decode_item(item: Column) -> Column:
    """``struct(kind, value, lang)`` for one item text."""
    kind = (
        F.when(item.rlike(IRI_PATTERN), F.lit("iri"))
        .when(item.rlike(LITERAL_PATTERN), F.lit("literal"))
        .when(item.rlike(NAME_PATTERN), F.lit("name"))
        .otherwise(F.lit("text"))
    )
    value = (
        F.when(kind == "iri", F.regexp_extract(item, IRI_PATTERN, 1))
        .when(kind == "literal", F.regexp_extract(item, LITERAL_PATTERN, 1))
        .otherwise(item)
    )
    lang = F.when(kind == "literal", F.regexp_extract(item, LITERAL_PATTERN, 2))
    return F.struct(kind.alias("kind"), value.alias("value"), lang.alias("lang"))


def decode_items(cell: Column) -> Column:
    """``array<struct<kind,value,lang>>`` of a cell's items."""
    return F.transform(split_items(cell), decode_item)


def first_iri(cell: Column) -> Column:
    """The first ``<...>`` item of a cell, brackets kept; null if none."""
    iris = F.filter(split_items(cell), lambda i: i.rlike(IRI_PATTERN))
    return F.try_element_at(iris, F.lit(1))


def strip_brackets(iri: Column) -> Column:
    """An IRI without its angle brackets; other text unchanged."""
    return F.when(iri.rlike(IRI_PATTERN), F.regexp_extract(iri, IRI_PATTERN, 1)).otherwise(iri)


def iri_code(iri: Column) -> Column:
    """The code at the end of a concept IRI: the text after the last ``/``,
    without the closing ``>``."""
    return F.regexp_replace(F.substring_index(iri, "/", -1), ">\\z", "")


def iri_suffix_code(iri: Column, width: int = 5) -> Column:
    """The ``width`` characters just before the last character of the IRI."""
    return F.substring(iri, -(width + 1), width)
