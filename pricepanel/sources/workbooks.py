"""List landed ``.xlsx`` workbooks and parse their first sheet."""

from __future__ import annotations

import io
import posixpath
import struct
import zlib
from collections import defaultdict
from functools import cache
from string import digits
from xml.etree.ElementTree import Element, ParseError, fromstring
from zipfile import BadZipFile, ZipFile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.sources.listing import with_payloads
from pricepanel.sources.payloads import Grid, list_landed_files, parse_grids

_FILE_NAME_PATTERN = r"^(?:(.+)/)?([^/_]+)_([^/_]+)_WEEKLY_([0-9]{4})\.xlsx$"

# Exceptions raised by corrupt archives, missing archive members and malformed XML.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)

# Maximum sheet dimensions in the xlsx format.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384


def read_workbook_folder(
    spark: SparkSession, folder: str, area: str | None = None
) -> DataFrame:
    """Read a folder's ``.xlsx`` files as ``price_workbooks`` rows with a ``problem`` column."""
    return with_payloads(list_workbooks(spark, folder, area))


def list_workbooks(
    spark: SparkSession, folder: str, area: str | None = None
) -> DataFrame:
    """List the ``.xlsx`` files under a folder with their path metadata, without reading them.

    Area, grade, market and year come from a path like ``north/Premium_Wholesale_WEEKLY_2017.xlsx``;
    top-level files default to ``area``. If the metadata is incomplete, ``problem`` is set to
    ``misnamed`` or ``no_area`` and the unknown fields are null.
    """

    def extract_group(index: int) -> Column:
        return F.nullif(
            F.regexp_extract("file_name", _FILE_NAME_PATTERN, index), F.lit("")
        )

    problem_expr = (
        "CASE WHEN yr IS NULL THEN 'misnamed' WHEN area IS NULL THEN 'no_area' END"
    )
    files_df = list_landed_files(spark, folder, ".xlsx").select(
        "file_id",
        F.ifnull(extract_group(1), F.lit(area)).alias("area"),
        extract_group(4).cast("int").alias("yr"),
        extract_group(2).alias("grade"),
        extract_group(3).alias("market"),
        "file_name",
        "landed_at",
        "uri",
        "n_bytes",
    )
    return files_df.withColumn("problem", F.expr(problem_expr))


def parse_workbook_grids(workbooks_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``grid``, the first sheet's cells, or null if it is unreadable."""
    return parse_grids(workbooks_df, "payload", first_sheet)


def unreadable_workbooks(grids: DataFrame) -> DataFrame:
    """Filter ``parse_workbook_grids`` output to empty, truncated or non-workbook files."""
    return grids.filter("grid IS NULL").drop("grid")


def first_sheet(payload: bytes) -> Grid | None:
    """Return the first sheet's trimmed raw values from A1 to the last used row; None if unreadable.

    Only the first row is padded to the sheet's last used column; the others end at their own last
    value. Otherwise, a single distant cell could allocate billions of blank cells.
    """
    try:
        with ZipFile(io.BytesIO(payload)) as archive:
            cells = _read_non_empty_cells(*_read_sheet_and_shared_strings(archive))
    except _CORRUPT_FILE_ERRORS:
        return None
    rows = range(1, max(cells, default=0) + 1)
    width = max(map(max, cells.values()), default=0)
    if len(rows) > _MAX_ROWS or width > _MAX_COLUMNS:
        return None
    grid: Grid = [[]] * len(rows)
    for row in filter(rows.__contains__, {1, *cells}):
        last_column = width if row == 1 else max(cells[row])
        grid[row - 1] = list(map(cells[row].get, range(1, last_column + 1)))
    return grid


def _read_sheet_and_shared_strings(archive: ZipFile) -> tuple[Element, list[str]]:
    """Return the first sheet in workbook order, whatever its file name, and the shared strings."""

    def parse_member(target: str) -> Element:
        return fromstring(
            archive.read(posixpath.normpath(posixpath.join("/xl", target))[1:])
        )

    relationships = {
        rel.get("Id"): rel.attrib for rel in parse_member("_rels/workbook.xml.rels")
    }
    sheet_entry = parse_member("workbook.xml").findall("{*}sheets/{*}sheet")[0]
    (rel_id,) = (value for name, value in sheet_entry.items() if name.endswith("}id"))
    shared_strings = [
        _join_text_runs(item)
        for rel in relationships.values()
        if rel["Type"].endswith("/sharedStrings")
        for item in parse_member(rel["Target"]).findall("{*}si")
    ]
    return parse_member(relationships[rel_id]["Target"]), shared_strings


def _read_non_empty_cells(
    sheet: Element, shared_strings: list[str]
) -> defaultdict[int, dict[int, str]]:
    """Return cell values keyed by row and column, skipping blank and error cells."""
    namespace = sheet.tag.removesuffix("worksheet")
    row_tag, cell_tag, value_tag, inline_tag = (
        namespace + t for t in ("row", "c", "v", "is")
    )
    cells = defaultdict(dict)
    column_number = cache(_column_number)
    row_number = 0
    for row in sheet.iter(row_tag):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        for cell in row.iter(cell_tag):
            column = column_number(cell.get("r", "").rstrip(digits)) or column + 1
            cell_type = cell.get("t")
            text = cell.findtext(value_tag, "")
            if cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif cell_type == "inlineStr":
                text = "".join(map(_join_text_runs, cell.iter(inline_tag)))
            if cell_type != "e" and (text := text.strip()):
                cells[row_number][column] = text
    return cells


def _join_text_runs(item: Element) -> str:
    """Concatenate the text of a plain or rich text element, excluding phonetic guides."""
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based index (``A`` is 1, ``AB`` is 28), or 0 if empty."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
