"""Parsing of text columns into numbers and dates, as Spark column expressions.

Bad input never raises: every parser returns NULL for text it cannot read, so
the job runs unchanged with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optionally a period and digits.
# Exponents, thousands separators, units and bare periods are not numbers here.
# (``\z`` and not ``$``: Java's ``$`` also matches before a final line break.)
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A calendar date written exactly yyyy-MM-dd.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: Column | str) -> Column:
    """Decimal text to double; ``'7.1'`` is exactly 7.1, anything else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_whole(c: Column | str, data_type: str = "bigint") -> Column:
    """Decimal text to an integer type, truncating toward zero.

    ``'12.7'`` gives 12 and ``'1500.0'`` gives 1500; values outside the range
    of ``data_type`` and non-numbers give NULL. The fraction is cut off as
    text, so no rounding or float detour can change the integer part.
    """
    text = F.trim(_col(c))
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(DECIMAL_TEXT), whole.try_cast(data_type))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; other layouts and impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def parse_runtime(c: Column | str) -> Column:
    """Runtime text to whole minutes by keeping all ASCII digits in order.

    ``'142 min'`` gives 142, ``'1h 30m'`` gives 130, ``'1,095 min'`` gives
    1095; no digits or a number beyond the int range give NULL.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("int")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def year_key(c: Column | str, data_type: str = "bigint") -> Column:
    """Calendar year of a date as a grouping key."""
    return F.year(_col(c)).cast(data_type)


def month_key(c: Column | str, data_type: str = "bigint") -> Column:
    """Calendar month (1-12) of a date as a grouping key."""
    return F.month(_col(c)).cast(data_type)
