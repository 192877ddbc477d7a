"""Text extraction from HTML that may be malformed or truncated.

The patterns behave the same in Java and Python, so the table reader shares them. Possessive
quantifiers keep matching linear and avoid stack overflows on pages of any length.
"""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricepanel.functions.text import trim_whitespace

TAG_NAME_PATTERN = r"/?[a-z][^\s/>]*+"

# The attributes after a tag name. A quoted value may contain ">".
ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""

# Comments, scripts, styles and declarations, each without its opening "<".
NON_CONTENT_PATTERN = (
    r"!--.*?(?:-->|$)"
    r"|script[\s>].*?(?:</script\s*>|$)"
    r"|style[\s>].*?(?:</style\s*>|$)"
    r"|[!?][^>]*+>?"
)

_TAG_NAME_END_PATTERN = r"(?![^\s/>])"
_MARKUP_PATTERN = (
    rf"<(?:{NON_CONTENT_PATTERN}|{TAG_NAME_PATTERN}{ATTRIBUTES_PATTERN}>?)"
)


def _until_tag_pattern(tag_names: str) -> str:
    """Build a regex that consumes text and markup up to the next tag matching ``tag_names``."""
    return rf"(?:[^<]++|(?!<(?:{tag_names}){_TAG_NAME_END_PATTERN})(?:{_MARKUP_PATTERN}|<))*+"


_FIRST_TABLE_ROW_PATTERN = rf"(?is)\A{_until_tag_pattern('table')}<table{ATTRIBUTES_PATTERN}>{_until_tag_pattern('/?table|tr')}<tr"
_PARAGRAPH_PATTERN = rf"p{_TAG_NAME_END_PATTERN}{ATTRIBUTES_PATTERN}>{_until_tag_pattern('/?p|/?div|/?table')}"

# Also match non-content markup and tags with attributes, so that a "<p>" inside them is skipped.
_PARAGRAPH_SCAN_PATTERN = rf"(?is)<(?:{NON_CONTENT_PATTERN}|({_PARAGRAPH_PATTERN})|[a-z][^\s>]*+\s{ATTRIBUTES_PATTERN})"

_ENTITY_OR_TEXT_PATTERN = (
    r"[^&]++|&(?:(?:#[0-9]++|#[xX][0-9a-fA-F]++|[0-9a-zA-Z]++);?)?"
)

# Legacy entities need no semicolon, even when followed by more letters. The longest match wins.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)

# Spark map lookups are linear scans, so put the most common entities first.
_NAMED_ENTITIES_JSON = json.dumps(
    {name: html5[name] for name in ("amp;", "quot;", "nbsp;", *html5)}
)

# Lookup for code points below 160. Most control characters are dropped; 128-159 are Windows-1252.
_LOW_CODE_POINTS_JSON = json.dumps([unescape(f"&#{number};") for number in range(160)])


def has_table(page: Column) -> Column:
    """Check whether the page's first table has a row. Scanning stops at that row."""
    return page.rlike(_FIRST_TABLE_ROW_PATTERN)


def decode_entities(text: Column | str) -> Column:
    """Decode named and numeric HTML entities, exactly as ``html.unescape`` does."""

    def decode_token(token: Column) -> Column:
        is_numeric = token.startswith("&#")
        decoded = F.when(is_numeric, _decode_numeric_entity(token)).otherwise(
            _decode_named_entity(F.substr(token, F.lit(2)))
        )
        return F.ifnull(F.when(token.startswith("&"), decoded), token)

    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT_PATTERN), 0)
    return F.array_join(F.transform(tokens, decode_token), "")


def _decode_named_entity(name: Column) -> Column:
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES_JSON), "map<string,string>")
    candidates = F.array(
        name, F.regexp_extract(name, f"^({'|'.join(_LEGACY_ENTITY_NAMES)})", 1)
    )

    def decode_prefix(prefix: Column) -> Column:
        return F.concat(
            F.try_element_at(entity_map, prefix), F.substr(name, F.length(prefix) + 1)
        )

    return F.get(
        F.array_compact(F.transform(F.array_remove(candidates, ""), decode_prefix)), 0
    )


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, "(?i)#x?0*([0-9a-f]+)", 1)
    decimal = F.when(entity.ilike("&#x%"), F.conv(digits, 16, 10)).otherwise(digits)
    code_point = F.when(F.length(digits) <= 7, decimal.cast("int"))
    is_noncharacter = code_point.between(0xFDD0, 0xFDEF) | (
        code_point % 0x10000 >= 0xFFFE
    )
    return (
        F.when(
            code_point.isNull()
            | code_point.between(0xD800, 0xDFFF)
            | (code_point > 0x10FFFF),
            "\ufffd",
        )
        .when(
            code_point < 160,
            F.get(
                F.from_json(F.lit(_LOW_CODE_POINTS_JSON), "array<string>"), code_point
            ),
        )
        .when(is_noncharacter, "")
        .otherwise(
            F.decode(F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32")
        )
    )


def paragraphs(page: Column | str) -> Column:
    """Extract the trimmed plain text of every ``p`` element in order, including empty ones.

    An unclosed paragraph ends at the next ``p``, ``div`` or ``table`` tag, or at the end of input.
    """

    def to_plain_text(element: Column) -> Column:
        stripped = F.regexp_replace(
            F.concat(F.lit("<"), element), f"(?is){_MARKUP_PATTERN}", ""
        )
        return trim_whitespace(decode_entities(stripped))

    elements = F.array_remove(
        F.regexp_extract_all(page, F.lit(_PARAGRAPH_SCAN_PATTERN), 1), ""
    )
    return F.transform(elements, to_plain_text)
