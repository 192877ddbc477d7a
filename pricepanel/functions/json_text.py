"""Strict JSON parsers that return null for malformed input or a schema mismatch.

``from_json`` alone is too permissive for landed files. It ignores trailing text, coerces numbers
to strings and returns partial results for truncated documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_STRING_OR_NULL_PATTERN = f"(?:{_STRING_PATTERN}|null)"


def _container_pattern(opening: str, item: str, closing: str) -> str:
    return rf"\{opening}\s*+(?:{item}(?:\s*+,\s*+{item})*+)?\s*+\{closing}"


def _parse_if_matches(text: Column, pattern: str, schema: str) -> Column:
    return F.from_json(F.when(text.rlike(rf"\A\s*+{pattern}\s*+\z"), text), schema)


def string_lists(text: Column) -> Column:
    """Parse a JSON array of arrays whose elements are strings or nulls."""
    pattern = _container_pattern(
        "[", _container_pattern("[", _STRING_OR_NULL_PATTERN, "]"), "]"
    )
    return _parse_if_matches(text, pattern, "array<array<string>>")


def string_map(text: Column) -> Column:
    """Parse a JSON object whose values are strings or nulls."""
    pattern = _container_pattern(
        "{", rf"{_STRING_PATTERN}\s*+:\s*+{_STRING_OR_NULL_PATTERN}", "}"
    )
    return _parse_if_matches(text, pattern, "map<string,string>")


def parse_json_object(text: Column) -> Column:
    """Parse a single well-formed JSON object into a variant for ``get_json_field``.

    The text is nested in a wrapper field so that trailing content fails the parse instead of
    being ignored.
    """
    object_text = F.when(text.rlike(r"(?s)\A\s*\{.*\}\s*\z"), text)
    return F.try_parse_json(F.concat(F.lit('[{"value":'), object_text, F.lit("}]")))


def get_json_field(parsed: Column | str, path: str, data_type: str) -> Column:
    """Extract a path such as ``rows[0].status`` from a ``parse_json_object`` result.

    Returns null if the value is missing or cannot be cast to ``data_type``.
    """
    return F.try_variant_get(parsed, f"$[0].value.{path}", data_type)
