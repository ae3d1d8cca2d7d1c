"""Decoding of approval section headers and of coded facility items.

A section column is named ``Part<letter>Section<numeral><Title>``, e.g.
``PartASectionIUngulates``. Its cells list items such as
``SH (Slaughterhouse)``, whose code is the facility.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position (1-based) of the part letter in a section header.
PART_POSITION = 5
# Position (1-based) where the section numeral starts in a section header.
NUMERAL_POSITION = 13
# The numeral: a run of digits or capitals directly followed by a capital,
# the first letter of the section title.
SECTION_PATTERN = "[0-9A-Z]+(?=[A-Z])"
# The facility code: the first run of letters or digits directly followed
# by a plain space (U+0020).
FACILITY_PATTERN = r"[\p{L}\p{N}]+(?= )"
# Spelling of a section whose numeral cannot be read.
MISSING_NUMERAL = "NA"
# Roll-up columns that repeat the section columns of one part.
ROLLUP_HEADERS = ("PartAAllSections", "PartBAllSections")


def is_section_header(name: str) -> bool:
    """Section columns start with ``Part`` in any case; roll-ups are not sections."""
    return name[:4].lower() == "part" and name not in ROLLUP_HEADERS


def part_of(header: Column) -> Column:
    return F.substring(header, PART_POSITION, 1)


def section_of(header: Column) -> Column:
    """``<part>-<numeral>``, e.g. ``A-II``; ``A-NA`` when the numeral is unreadable.

    Applied to a literal header the whole expression is constant-folded by
    the optimizer, so a melt pays nothing per row for it.
    """
    tail = F.substring(header, NUMERAL_POSITION, 1 << 30)
    numeral = F.regexp_substr(tail, F.lit(SECTION_PATTERN))
    return F.concat(part_of(header), F.lit("-"), F.coalesce(numeral, F.lit(MISSING_NUMERAL)))


def facility_of(item: Column) -> Column:
    """The facility code of one listed item, or null when none can be read."""
    return F.regexp_substr(item, F.lit(FACILITY_PATTERN))
