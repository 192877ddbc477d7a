"""Extract tables and paragraphs from landed HTML pages."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html import unescape
from itertools import accumulate, chain, pairwise, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.markup import (
    ATTRIBUTES_PATTERN,
    NON_CONTENT_PATTERN,
    TAG_NAME_PATTERN,
    paragraphs,
)
from pricepanel.sources.payloads import (
    GRID_TYPE,
    Grid,
    pad_rows,
    parse_grids,
    parse_payloads,
)

# A cell's end tag is redundant when the next cell starts right after it, so it is skipped.
_REDUNDANT_END_TAG = r"(?:/t[dh]><(?=t[dh][\s>]))?"
_TAG = re.compile(
    rf"(?ais)<{_REDUNDANT_END_TAG}(?:{NON_CONTENT_PATTERN}|({TAG_NAME_PATTERN})({ATTRIBUTES_PATTERN})>?)"
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*("[^"]*"|'[^']*'|\S*)""")
_TABLE_TAGS = frozenset(("table", "/table", "tr", "/tr", "td", "/td", "th", "/th"))

# Spark arrays are indexed by 32-bit integers.
_MAX_ARRAY_LENGTH = 2**31 - 1


def parse_page_grids(pages_df: DataFrame) -> DataFrame:
    """Replace each page's ``body`` with a ``grid`` of its first table; empty if it has no table."""
    return parse_grids(pages_df, "body", first_table)


def parse_run_length_grids(pages_df: DataFrame) -> DataFrame:
    """Like ``parse_page_grids``, but run-length encode the columns, with run lengths in ``spans``.

    A banner with a colspan of two billion then takes up a single cell. The cleaning step expands
    only the cells that it keeps.
    """
    output_types = {"grid": GRID_TYPE, "spans": pa.list_(pa.int32())}
    return parse_payloads(pages_df, "body", first_table_runs, output_types)


def parse_page_paragraphs(pages_df: DataFrame) -> DataFrame:
    """Explode each page's ``body`` into one row per ``paragraph``, indexed by ``paragraph_idx``."""
    passthrough_columns = pages_df.drop("body").columns
    exploded = F.posexplode(paragraphs("body")).alias("paragraph_idx", "paragraph")
    return pages_df.select(*passthrough_columns, exploded).withColumn(
        "paragraph_idx", F.col("paragraph_idx") + 1
    )


def first_table(page: str) -> Grid:
    """Parse a page's first table into trimmed text, repeating each cell across its colspan."""
    rows, spans = first_table_runs(page)
    if sum(spans) == len(spans):
        return rows
    return [list(chain.from_iterable(map(repeat, row, spans))) for row in rows]


def first_table_runs(page: str) -> tuple[Grid, list[int]]:
    """Parse a page's first table with run-length encoded columns; return its rows and run lengths.

    A run is a range of adjacent columns with no cell boundary between them in any row. The first
    column, which holds the labels, is always its own run.
    """
    rows, colspans_by_row = _parse_table_cells(page)
    cell_ends_by_row = {
        row_idx: list(
            accumulate(
                colspans.get(cell_idx, 1) for cell_idx in range(len(rows[row_idx]))
            )
        )
        for row_idx, colspans in colspans_by_row.items()
    }
    n_unit_runs = max(
        (
            1 if row_idx in cell_ends_by_row else len(row)
            for row_idx, row in enumerate(rows)
        ),
        default=0,
    )
    run_ends = sorted(
        {*range(1, n_unit_runs + 1), *chain.from_iterable(cell_ends_by_row.values())}
    )
    for row_idx, cell_ends in cell_ends_by_row.items():
        rows[row_idx] = [
            rows[row_idx][bisect_left(cell_ends, end)]
            for end in run_ends
            if end <= cell_ends[-1]
        ]
    return pad_rows(rows, ""), [end - start for start, end in pairwise([0, *run_ends])]


def _parse_table_cells(page: str) -> tuple[Grid, dict[int, dict[int, int]]]:
    """Return the first table's unexpanded cells, and colspans above 1 keyed by row and cell index.

    Closing tags are optional, so a truncated page still yields the cells it contains. A nested
    table is treated as part of the enclosing cell's text.
    """
    rows: Grid = []
    colspans_by_row: dict[int, dict[int, int]] = defaultdict(dict)
    row = cell = None
    depth = 0
    tokens = _TAG.split(page)
    for name, attributes, text in zip(tokens[1::3], tokens[2::3], tokens[3::3]):
        tag = name and name.lower()
        if (
            depth != 1
            or tag not in _TABLE_TAGS
            or (tag == "table" and cell is not None)
        ):
            depth = max(0, depth + (tag == "table") - (tag == "/table"))
            if cell is not None:
                cell += text
            continue
        if cell is not None:
            row.append(unescape(cell).strip())
            cell = None
        if tag in ("td", "th"):
            if row is not None:
                cell = text
                if attributes and (colspan := _parse_colspan(attributes)) > 1:
                    colspans_by_row[len(rows) - 1][len(row)] = colspan
        elif tag == "tr":
            rows.append(row := [])
        elif tag == "/tr":
            row = None
        elif tag in ("table", "/table"):
            break
    if cell is not None:
        row.append(unescape(cell).strip())
    return rows, colspans_by_row


def _parse_colspan(attributes: str) -> int:
    """Parse a cell's ``colspan``, defaulting to 1 if it is missing, invalid or out of range."""
    if "colspan" in attributes.lower():
        for name, value in _ATTRIBUTE.findall(attributes):
            if name.lower() == "colspan":
                digits_match = re.match(r"""["']?\s*([0-9]+)""", value)
                colspan = float(digits_match[1]) if digits_match else 0
                return int(colspan) if 1 <= colspan <= _MAX_ARRAY_LENGTH else 1
    return 1
