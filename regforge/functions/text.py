"""Column expressions for raw text cells.

Downloads arrive with padded cells, several spellings of "no value" and
comma-space lists. These helpers turn such cells into comparable values
with built-in Spark expressions only, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every raw cell.
CELL_PAD = " \t"
# Cell texts that mean "no value" once the padding is stripped.
NULL_TOKENS = ("", "NA")
# Unicode White_Space as a Java regex class: the separators (Zs, Zl, Zp,
# which include the no-break space) plus tab, line feed, vertical tab,
# form feed, carriage return and next-line.
UNICODE_SPACE = r"[\p{Z}\t\n\x{0B}\f\r\x{85}]"


def col(name: str) -> Column:
    """Reference a column whose name may hold dots, dashes or colons."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_cell(c: Column) -> Column:
    """Strip spaces and tabs from both ends; empty and ``NA`` become null."""
    t = F.btrim(c, F.lit(CELL_PAD))
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def trim_unicode(c: Column) -> Column:
    """Strip Unicode whitespace (no-break space included) from both ends."""
    return F.regexp_replace(c, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+\\z", "")


def squash_unicode_space(c: Column) -> Column:
    """Replace every run of Unicode whitespace with one plain space."""
    return F.regexp_replace(c, f"{UNICODE_SPACE}+", " ")


def literal_pattern(text: str) -> str:
    """A Java regex that matches ``text`` literally."""
    if "\\E" in text:
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
    return "\\Q" + text + "\\E"


def split_on(c: Column, separator: str) -> Column:
    """Split on an exact separator; empty pieces, trailing ones included, stay."""
    return F.split(c, literal_pattern(separator), -1)


def before_marker(c: Column, marker: str) -> Column:
    """The text before the first ``marker``; the whole text if it has none."""
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substring(c, F.lit(1), pos - 1)).otherwise(c)


def composite_key(*parts: Column, separator: str = ":", null_text: str = "NA") -> Column:
    """Join parts with ``separator``, spelling a missing part as ``null_text``."""
    return F.concat_ws(
        separator, *[F.coalesce(p.cast("string"), F.lit(null_text)) for p in parts]
    )
