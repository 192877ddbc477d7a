"""Date parsing for report headers. Invalid dates return null, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_DAY_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}"
_YEAR_MONTH_DAY_PATTERN = r"\A[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}\z"


def date_from_header(text: Column) -> Column:
    """Parse a year, month and day separated by ``-`` or ``/``. Leading zeros are optional."""
    return _to_date(F.when(text.rlike(_YEAR_MONTH_DAY_PATTERN), text))


def date_from_parts(year: Column, month_day: Column) -> Column:
    """Build a date from a numeric year and a month/day prefix: ``1/5``, ``01/05`` or ``1/5*``."""
    is_plausible = (
        year.between(1, 9999) & (year % 1 == 0) & month_day.rlike(_MONTH_DAY_PATTERN)
    )
    year_text = F.lpad(year.cast("int").cast("string"), 4, "0")
    text = F.concat(
        year_text, F.lit("/"), F.regexp_extract(month_day, _MONTH_DAY_PATTERN, 0)
    )
    return _to_date(F.when(is_plausible, text))


def _to_date(text: Column) -> Column:
    return F.replace(text, F.lit("/"), F.lit("-")).try_cast("date")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")
