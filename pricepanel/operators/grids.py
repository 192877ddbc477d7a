"""Cleaning of reports stored as one ``grid`` (an array of rows of cells) per DataFrame row.

A landed file is already a single value, so its header, duplicates and blocks can be found with
array functions in the task that parsed it. This needs no shuffle and also works for streaming.
See ``sheets`` for grids that are stored row by row and may be of any size.

Pages and tax reports may include ``spans``, the number of identical columns that each stored
column represents. Cells are expanded by their span only after filtering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.conventions import (
    AVERAGE_MARKER,
    DATE_MARKER,
    LEVY_MARKER,
    NATIONAL_LABEL,
    PAGE_NOISE_MARKERS,
    PRICE_HEADER_ROW,
    TAX_HEADER_ROW,
    TITLE_ROWS,
    WORKBOOK_NOISE_MARKERS,
)
from pricepanel.functions.dates import date_from_header, date_from_parts
from pricepanel.functions.numbers import decimal_number, first_number, strict_number
from pricepanel.functions.text import contains_any


def explode_grid_rows(reports: DataFrame) -> DataFrame:
    """Explode ``grid`` into one row per grid row, with a 1-based ``row_idx`` and ``cells``."""
    rows = _with_width(reports).select("*", F.posexplode("grid").alias("_at", "_row"))
    return rows.select(
        *_passthrough_columns(reports),
        F.expr("_at + 1L AS row_idx"),
        _padded_row().alias("cells"),
    )


def extract_page_prices(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Unpivot a price page's ``grid`` into ``price_date``, ``city`` and ``price`` rows.

    Drops titles, footnotes, zone and national averages, banners, duplicate labels, ``Average``
    columns and columns without a valid date. A cell without a number is kept as a null price.
    With ``keep_empty``, a page that yields no rows produces one row with a null ``city``.
    """
    inline_fn = F.inline_outer if keep_empty else F.inline
    is_city = (
        f"NOT contains(row.label, '{DATE_MARKER}') AND row.label != '{NATIONAL_LABEL}'"
    )
    # In a banner row, every cell repeats the label.
    has_data_cells = "exists(_columns, c -> row.cells[c.at] != row.label)"
    return (
        pages.transform(_with_deduplicated_rows)
        .transform(_with_dated_columns)
        .select(
            "*",
            inline_fn(F.expr(f"filter(_rows, row -> {is_city} AND {has_data_cells})")),
        )
        .select("*", inline_fn(F.when(F.col("label").isNotNull(), F.col("_columns"))))
        .filter("label IS NULL OR cells[at] != label")
        .select(
            *_passthrough_columns(pages),
            F.col("day").alias("price_date"),
            F.col("label").alias("city"),
            first_number(F.expr("cells[at]")).alias("price"),
        )
    )


def _with_deduplicated_rows(pages: DataFrame) -> DataFrame:
    """Add ``_rows``: the ``label``, ``line`` and ``cells`` of the first non-noise row per label."""

    def has_valid_label(row: Column) -> Column:
        label = F.get(row, 0)
        return (label != "") & ~contains_any(label, PAGE_NOISE_MARKERS)

    # After sorting by label and position, keep each row whose label differs from the previous one.
    sorted_rows = "sort_array(transform(_rows, (cells, line) -> struct(cells[0] label, line, cells)))"
    first_per_label = (
        "filter(_rows, (row, nth) -> NOT row.label <=> get(_rows, nth - 1).label)"
    )
    return (
        pages.withColumn("_rows", F.filter(_rows_after(TITLE_ROWS), has_valid_label))
        .withColumn("_rows", F.expr(sorted_rows))
        .withColumn("_rows", F.expr(first_per_label))
    )


def _with_dated_columns(pages: DataFrame) -> DataFrame:
    """Add ``_columns``: the index ``at`` and ``day`` of each column of prices for a single date."""

    def parse_column_date(col_idx: Column) -> Column:
        day = date_from_parts(F.col("_year"), F.get("_header", col_idx))
        return F.struct(col_idx.alias("at"), day.alias("day"))

    header = f"""array_min(transform(
        filter(_rows, row -> contains(row.label, '{DATE_MARKER}')),
        row -> struct(row.line AS line, row.cells AS cells))).cells"""
    average_indices = f"""flatten(transform(
        filter(_rows.cells, cells -> array_contains(cells, '{AVERAGE_MARKER}')),
        cells -> transform(cells, (cell, at) -> if(cell = '{AVERAGE_MARKER}', at, NULL))))"""
    price_indices = F.expr(
        f"array_except(transform(_header, (cell, at) -> at), array(0) || {average_indices})"
    )
    return (
        pages.withColumn("_header", F.expr(header))
        .withColumn("_year", first_number(F.get("_header", 0)))
        .withColumn(
            "_columns",
            F.filter(
                F.transform(price_indices, parse_column_date),
                lambda c: c.day.isNotNull(),
            ),
        )
        .withColumn(
            "_columns",
            F.flatten(F.transform("_columns", lambda c: _run(pages, c, c.at))),
        )
    )


def workbook_prices(workbooks: DataFrame) -> DataFrame:
    """Unpivot a workbook's ``grid`` into ``price_date``, ``city`` and ``price`` rows.

    The year comes from the ``yr`` column. Only zone averages and footnotes are dropped. Unlike for
    pages, duplicate labels and national rows are kept, as are undated columns, with a null date.
    """
    passthrough_cols = _passthrough_columns(workbooks)
    header = F.get("grid", PRICE_HEADER_ROW - 1)
    dates = F.transform(header, lambda text: date_from_parts(F.col("yr"), text))
    label = F.get("_row", 0)
    return (
        _with_width(workbooks)
        .withColumn("_dates", dates)
        .withColumn("_row", F.explode(_rows_after(PRICE_HEADER_ROW)))
        .filter(~contains_any(label, WORKBOOK_NOISE_MARKERS))
        .withColumn("_row", _padded_row())
        .transform(_explode_dated_cells, "price_date")
        .select(
            *passthrough_cols,
            "price_date",
            label.alias("city"),
            decimal_number("_cell").alias("price"),
        )
    )


def extract_levy_rates(reports: DataFrame, levy_marker: str = LEVY_MARKER) -> DataFrame:
    """Unpivot a tax report's ``grid`` into ``state_name``, ``tax_date`` and ``tax`` rows.

    Below the date header, each blank label starts a block whose second row names the state.
    Emits one row per non-empty, dated cell in the rows whose label contains ``levy_marker``.
    """
    passthrough_cols = _passthrough_columns(reports)
    header = F.get("grid", TAX_HEADER_ROW - 1)
    block_starts = f"""filter(
        transform(grid, (row, at) -> at),
        at -> at = {TAX_HEADER_ROW}
              OR (at > {TAX_HEADER_ROW} AND ifnull(get(grid[at], 0), '') = ''))"""
    blocks = """transform(_starts, (start, nth) -> transform(
        sequence(start, ifnull(get(_starts, nth + 1), size(grid)) - 1), at -> grid[at]))"""
    return (
        reports.withColumn("_dates", F.transform(header, date_from_header))
        .withColumn("_starts", F.expr(block_starts))
        .withColumn("_block", F.expr(f"explode({blocks})"))
        .drop("grid", "_starts")
        .withColumn("state_name", F.expr("get(get(_block, 1), 0)"))
        .withColumn("_row", F.explode("_block"))
        .filter(F.get("_row", 0).contains(levy_marker))
        .transform(_explode_dated_cells, "tax_date")
        .filter("tax_date IS NOT NULL AND _cell != ''")
        .withColumn("_cell", F.explode(_run(reports, F.col("_cell"), F.col("_at"))))
        .select(
            *passthrough_cols,
            "state_name",
            "tax_date",
            strict_number("_cell").alias("tax"),
        )
    )


def _passthrough_columns(reports: DataFrame) -> list[str]:
    return [column for column in reports.columns if column not in ("grid", "spans")]


def _run(reports: DataFrame, value: Column, col_idx: Column) -> Column:
    """Return an array that repeats ``value`` by the span of column ``col_idx`` (default 1)."""
    span = F.get("spans", col_idx) if "spans" in reports.columns else F.lit(None)
    return F.array_repeat(value, F.ifnull(span, F.lit(1)))


def _with_width(reports: DataFrame) -> DataFrame:
    """Add ``_width``, the size of the first grid row. Later rows may omit trailing blank cells."""
    return reports.withColumn("_width", F.array_size(F.get("grid", 0)))


def _padded_row() -> Column:
    return F.expr(
        "if(size(_row) < _width, _row || array_repeat(NULL, _width - size(_row)), _row)"
    )


def _rows_after(row_idx: int) -> Column:
    return F.filter("grid", lambda row, idx: idx >= row_idx)


def _explode_dated_cells(rows: DataFrame, date: str) -> DataFrame:
    """Explode ``_row`` into one ``_cell`` per non-label cell, with its date from ``_dates``."""
    cells = rows.select("*", F.posexplode("_row").alias("_at", "_cell")).filter(
        "_at > 0"
    )
    return cells.withColumn(date, F.get("_dates", "_at"))
