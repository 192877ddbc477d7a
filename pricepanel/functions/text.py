"""String helpers for normalizing and matching labels and names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{N}](?:[\p{L}\p{M}\p{N}]|(?<=[\p{L}\p{M}])['’.](?=\p{L}))*+"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"

# The characters that Python's str.strip removes, so trimming is consistent with the JVM side.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def title_case(text: Column | str) -> Column:
    """Uppercase the first character of each word and lowercase the rest.

    An apostrophe or period between two letters is part of the word, while a hyphen or bracket
    starts a new one: ``ST. ÉLVAN'S-SUR-LAC`` gives ``St. Élvan's-Sur-Lac``. Spark's ``initcap``
    splits words on spaces only.
    """

    def capitalize(token: Column) -> Column:
        return F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )

    tokens = F.regexp_extract_all(
        text, F.lit(f"{_WORD_PATTERN}|{_WORD_SEPARATOR_PATTERN}"), 0
    )
    return F.array_join(F.transform(tokens, capitalize), "")


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Blank cells are empty in pages but null in other formats."""
    return F.nullif(text, F.lit(""))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings (case-sensitive)."""
    return text.rlike("|".join(re.escape(substring) for substring in substrings))


def map_labels(label: Column | str, codes: Mapping[str, str]) -> Column:
    """Look up a label's code in a small static mapping. Unknown labels return null."""
    entries = [F.lit(part) for entry in codes.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), label)
