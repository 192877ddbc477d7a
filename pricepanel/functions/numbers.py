"""Number parsing for report cells. Text without a valid number returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GROUPED_NUMBER_PATTERN = r"-?(?:[0-9][0-9,]*(?:\.[0-9]+)?|\.[0-9]+)"
_STRICT_DECIMAL_PATTERN = r"\A-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)\z"


def first_number(text: Column | str) -> Column:
    """Extract the first number, ignoring commas: ``60.4*`` is 60.4 and ``1,234 mi`` is 1234."""
    digits = F.regexp_substr(text, F.lit(_GROUPED_NUMBER_PATTERN))
    return F.replace(digits, F.lit(",")).cast("double")


def decimal_number(text: Column | str) -> Column:
    """Parse text that consists only of a decimal number; a plain cast would accept ``13d``."""
    return F.regexp_substr(text, F.lit(_STRICT_DECIMAL_PATTERN)).cast("double")


def strict_number(text: Column | str) -> Column:
    """Parse a decimal rate with at most one percent sign, without rescaling: ``9.5%`` is 9.5."""
    return decimal_number(F.regexp_replace(text, r"\A([^%]*)%", "$1"))
