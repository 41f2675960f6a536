"""Parsing and enrichment rules as native Spark column expressions.

All rules use the ``try_`` forms so that a junk value becomes null instead of
failing the job under ANSI mode, and every rule stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MONEY

# A plain decimal number: optional minus sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# An optionally signed whole number.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
# The usual way to write a date.
ISO_DATE = "yyyy-MM-dd"

# Value segment bounds on the unit price (both strict).
HIGH_VALUE_ABOVE = 1000
MEDIUM_VALUE_ABOVE = 500


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a raw text value is null or the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def parse_plain_decimal(c: Column | str) -> Column:
    """Text to decimal(18,2), rounded half up; null unless it is a plain decimal.

    'NaN', 'inf', '1e5', ' 12' or '+3' are not plain decimals and give null, and
    so does a number too large for decimal(18,2).
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast(MONEY))


def parse_measure(c: Column | str, default: int) -> Column:
    """A measure as decimal(18,2), with ``default`` for missing or junk text."""
    return F.coalesce(parse_plain_decimal(c), F.lit(default).cast(MONEY))


def parse_whole_number(c: Column | str) -> Column:
    """Text to bigint; null unless it is an optionally signed whole number."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("bigint"))


def parse_date(c: Column | str, date_format: str = ISO_DATE) -> Column:
    """Text to date when it is a valid calendar date written exactly in ``date_format``, else null.

    The format consists of yyyy, MM, dd and separators, for four, two and two digits.
    The Gregorian calendar has no year 0, so '0000-...' is not a date (it would
    also be unreadable for clients whose dates start at year 1).
    """
    c = _col(c)
    written = "".join("[0-9]{%d}" % len(p) if p in ("yyyy", "MM", "dd") else re.escape(p) for p in re.split("(yyyy|MM|dd)", date_format))
    year = c.substr(date_format.index("yyyy") + 1, 4)
    return F.when(c.rlike(f"^{written}\\z") & (year != "0000"), F.try_to_date(c, date_format))


def parse_iso_date(c: Column | str) -> Column:
    """Text to date when it is a valid calendar date written yyyy-MM-dd, else null."""
    return parse_date(c)


def revenue(sales: Column | str, quantity: Column | str) -> Column:
    """sales x quantity as decimal(18,2), rounded half up (null on overflow)."""
    return (_col(sales) * _col(quantity)).try_cast(MONEY)


def customer_segment(sales: Column | str) -> Column:
    """'High Value' above 1000, 'Medium Value' above 500, else 'Low Value'."""
    s = _col(sales)
    return (
        F.when(s > HIGH_VALUE_ABOVE, F.lit("High Value"))
        .when(s > MEDIUM_VALUE_ABOVE, F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )
