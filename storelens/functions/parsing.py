"""Strict readers for text columns.

Raw feeds carry dates and numbers as text with junk in them.  These
expressions never throw (with or without ANSI mode); text that is not in the
expected form becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
WHOLE_TEXT = r"^[0-9]+([.]0)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Column | str) -> Column:
    """The text without surrounding white space of any kind."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def iso_date(c: Column | str) -> Column:
    """The date when the text is exactly a valid ``yyyy-MM-dd`` date, else NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def month_label(c: Column | str) -> Column:
    """``yyyy-MM`` of a strict ISO date text, else NULL."""
    return F.date_format(iso_date(c), "yyyy-MM")


def number(c: Column | str) -> Column:
    """The text read as a plain decimal number, surrounding spaces ignored.

    Thousands separators, currency signs, exponents, 'NaN' and words give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def whole_number(c: Column | str, low: int | None = None, high: int | None = None) -> Column:
    """The text read as a whole number (optionally ending in '.0') within bounds."""
    text = F.trim(_col(c))
    value = F.when(text.rlike(WHOLE_TEXT), F.regexp_replace(text, r"[.]0$", "").try_cast("int"))
    ok = value.isNotNull()
    if low is not None:
        ok = ok & (value >= low)
    if high is not None:
        ok = ok & (value <= high)
    return F.when(ok, value)
