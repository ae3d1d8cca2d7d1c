"""Lenient day-first date parsing as one column expression.

Audit dates are typed by hand: ``3/2/2017``, ``03.02.17``, ``3-Feb-2017``,
``3 February 2017``. A text parses when it is a day, a month and a year
separated by runs of characters that are neither letters nor digits.
Impossible dates (``31/02/2017``) and anything else give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
# Two-digit years from this value up are read as 19xx, lower ones as 20xx.
CENTURY_PIVOT = 69

# Day, month and year, separated by runs of characters that are neither letters nor digits.
SHAPE = r"^([0-9]{1,2})[^\p{L}\p{N}]+([0-9]{1,2}|[A-Za-z]+)[^\p{L}\p{N}]+([0-9]{4}|[0-9]{2})\z"


def parse_day_first(text: Column) -> Column:
    """Parse ``text`` as a day-first date; null when it is not one.

    The parts are put together as year-month-day, which Spark casts if the date
    exists. The expression is kept short, as it is compiled into one method
    with the rest of its stage, and a long method runs without the JIT.
    """
    day, month, year = (F.regexp_extract(text, SHAPE, i) for i in (1, 2, 3))
    numbers = {name: str(i) for i, full in enumerate(MONTH_NAMES, 1) for name in (full, full[:3])}
    number = F.try_element_at(F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]), F.lower(month))
    century = F.when(F.length(year) == 4, "").when(year >= str(CENTURY_PIVOT), "19").otherwise("20")
    return F.concat(century, year, F.lit("-"), F.coalesce(number, month), F.lit("-"), day).try_cast("date")
