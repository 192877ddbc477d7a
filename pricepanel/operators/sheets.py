"""Reshape and validate report grids stored row by row: ``sheet_id``, ``row_idx``, ``cells``.

Row and column indices are 1-based, and a row's first cell is its label. Sheets can be arbitrarily
large, so none is collected in a single task: sheet-level properties, such as the header or width,
are aggregated to one row and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.conventions import (
    AVERAGE_MARKER,
    DATE_MARKER,
    LEVY_MARKER,
    NATIONAL_LABEL,
    PAGE_NOISE_MARKERS,
    TAX_HEADER_ROW,
    TITLE_ROWS,
)
from pricepanel.functions.dates import date_from_header, date_from_parts
from pricepanel.functions.numbers import first_number, strict_number
from pricepanel.functions.text import blank_to_null, contains_any
from pricepanel.operators.lookup import Lookup
from pricepanel.operators.ranking import top_k_per_group
from pricepanel.runtime import checkpoint

SHEET_KEY = ("sheet_id",)
ROW_KEY = ("sheet_id", "row_idx")

CHUNK_ROWS = 100_000


def with_row_label(df: DataFrame) -> DataFrame:
    """Add ``row_label``, the first cell; null for a row without cells."""
    return df.withColumn("row_label", F.get("cells", 0))


def unpivot(df: DataFrame, header_row: Column | int) -> DataFrame:
    """Return one row per cell below the header and right of the label, with its ``column_head``.

    Short rows are padded with nulls to the width of their sheet.
    """
    width = F.max(F.size("cells")).alias("_width")
    header = F.max(F.when(F.col("row_idx") == header_row, F.col("cells"))).alias(
        "_header"
    )
    body = with_row_label(df.filter(F.col("row_idx") > header_row))
    return (
        Lookup.per_group(df, SHEET_KEY, width, header, having="_width > 1")
        .join(body, SHEET_KEY, "inner")
        .withColumn("col_idx", F.expr("explode(sequence(2, _width))"))
        .selectExpr(
            *ROW_KEY,
            "col_idx",
            "row_label",
            "get(_header, col_idx - 1) AS column_head",
            "get(cells, col_idx - 1) AS cell",
        )
    )


def find_marked_columns(df: DataFrame, marker: str = AVERAGE_MARKER) -> DataFrame:
    """Return each sheet's ``marked`` array: indices of columns with a cell equal to ``marker``.

    Sheets without the marker are omitted.
    """
    return (
        df.filter(F.array_contains("cells", marker))
        .select(*SHEET_KEY, F.posexplode("cells"))
        .filter(F.col("col") == marker)
        .groupBy(*SHEET_KEY)
        .agg(F.collect_set(F.col("pos") + 1).alias("marked"))
    )


def find_date_columns(df: DataFrame) -> DataFrame:
    """Parse each sheet's first ``DATE`` row, if it has one, into a ``columns`` array.

    Each element has ``col_idx``, ``column_head``, ``price_date`` and ``is_average``. The year is
    the first number in that row's label.
    """

    def parse_header_cell(cell: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("col_idx"),
            cell.alias("column_head"),
            date_from_parts(F.col("_year"), cell).alias("price_date"),
            F.array_contains("marked", index + 1).eqNullSafe(True).alias("is_average"),
        )

    column_metadata = F.filter(
        F.transform("_header", parse_header_cell), lambda column: column["col_idx"] > 1
    )
    return (
        df.filter(F.get("cells", 0).contains(DATE_MARKER))
        .groupBy(*SHEET_KEY)
        .agg(F.min_by("cells", "row_idx").alias("_header"))
        .withColumn("_year", first_number(F.get("_header", 0)))
        .join(find_marked_columns(df), list(SHEET_KEY), "left")
        .select(*SHEET_KEY, column_metadata.alias("columns"))
    )


def explode_dated_cells(df: DataFrame) -> DataFrame:
    """Return one row per cell with its ``price_date``, skipping ``DATE`` rows and ``Average`` columns."""
    date_columns = find_date_columns(df).selectExpr(
        *SHEET_KEY,
        """transform(filter(columns, c -> NOT c.is_average),
                     c -> struct(c.col_idx AS col_idx, c.price_date AS price_date)) AS _columns""",
    )
    passthrough_cols = df.drop("cells", "row_label").columns
    body = with_row_label(df).filter(
        ~F.col("row_label").contains(DATE_MARKER).eqNullSafe(True)
    )
    return (
        Lookup.of(date_columns)
        .join(body, SHEET_KEY, "inner")
        .select("*", F.inline("_columns"))
        .withColumn("cell", F.expr("get(cells, col_idx - 1)"))
        .select(*passthrough_cols, "col_idx", "row_label", "price_date", "cell")
    )


def with_block_numbers(df: DataFrame, stretch_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return each row's ``row_label`` (null if blank) and ``block_no``, a running count of blanks.

    The count is computed within chunks of ``stretch_rows`` rows, then offset by the totals of
    earlier chunks, so that a long sheet is distributed across tasks.
    """
    chunk_key = [*SHEET_KEY, "_stretch"]
    labels = df.select(
        *ROW_KEY,
        blank_to_null(F.get("cells", 0)).alias("row_label"),
        F.expr(f"row_idx div {stretch_rows:d}").alias("_stretch"),
    )
    blank_count = F.count_if(F.isnull("row_label"))
    running_total = F.sum("_blanks").over(
        Window.partitionBy(*SHEET_KEY).orderBy("_stretch")
    )
    offsets = (
        labels.groupBy(*chunk_key)
        .agg(blank_count.alias("_blanks"))
        .select(*chunk_key, (running_total - F.col("_blanks")).alias("_before"))
    )
    return (
        labels.withColumn(
            "_within",
            blank_count.over(Window.partitionBy(*chunk_key).orderBy("row_idx")),
        )
        .join(offsets, chunk_key)
        .selectExpr(*ROW_KEY, "row_label", "int(_before + _within) AS block_no")
    )


def with_block_headings(blocks: DataFrame, position: int = 2) -> DataFrame:
    """Add ``heading``, the block's label at ``position``, to the output of ``with_block_numbers``."""
    blocks = checkpoint(blocks)
    block_key = [*SHEET_KEY, "block_no"]
    headings = (
        top_k_per_group(blocks, block_key, ["row_idx"], position, "_nth")
        .filter(F.col("_nth") == position)
        .selectExpr(*block_key, "row_label AS heading")
    )
    return Lookup.of(headings).join(blocks, block_key)


def flag_duplicate_labels(df: DataFrame) -> DataFrame:
    """Add ``first_row_idx`` to rows whose ``row_label`` occurs more than once below the titles."""
    label_key = [*SHEET_KEY, "row_label"]
    body_row_idx = F.expr(
        f"if(row_idx > {TITLE_ROWS} AND row_label != '', row_idx, NULL)"
    )
    first_row_idx = F.when(F.count(body_row_idx) > 1, F.min(body_row_idx)).alias(
        "first_row_idx"
    )
    first_occurrences = Lookup.per_group(
        df, label_key, first_row_idx, having="first_row_idx IS NOT NULL"
    )
    return first_occurrences.join(df, label_key)


def find_conflicting_duplicates(df: DataFrame) -> DataFrame:
    """Find duplicate-label rows, which cleaning drops, whose cells differ from the first occurrence."""
    duplicates = flag_duplicate_labels(with_row_label(df)).filter(
        "row_idx >= first_row_idx"
    )
    first_occurrences = duplicates.filter("row_idx = first_row_idx").selectExpr(
        *SHEET_KEY, "row_label", "cells _kept"
    )
    diff_count_sql = (
        "size(array_remove(zip_with(cells, _kept, (a, b) -> a <=> b), true))"
    )
    return (
        Lookup.of(first_occurrences)
        .join(duplicates, [*SHEET_KEY, "row_label"], "inner")
        .selectExpr(
            *ROW_KEY, "row_label", "first_row_idx", f"{diff_count_sql} AS n_differing"
        )
        .filter("n_differing > 0")
    )


def page_prices(df: DataFrame) -> DataFrame:
    """Clean price pages by the rules of ``grids.extract_page_prices``; other columns pass through."""
    label = F.col("row_label")
    body = with_row_label(df).filter(
        (F.col("row_idx") > TITLE_ROWS)
        & (label != "")
        & ~contains_any(label, PAGE_NOISE_MARKERS)
    )
    return (
        explode_dated_cells(
            flag_duplicate_labels(body).filter(
                "ifnull(first_row_idx, row_idx) = row_idx"
            )
        )
        .filter("price_date IS NOT NULL AND NOT cell <=> row_label")
        .filter(label != NATIONAL_LABEL)
        .select(
            *df.drop("row_idx", "cells").columns,
            "price_date",
            label.alias("city"),
            first_number("cell").alias("price"),
        )
    )


def levy_rates(df: DataFrame, levy_marker: str = LEVY_MARKER) -> DataFrame:
    """Extract each tax sheet's rates by the rules of ``grids.extract_levy_rates``."""
    is_levy = F.col("row_label").contains(levy_marker)
    blocks = with_block_headings(
        with_block_numbers(df.filter(F.col("row_idx") > TAX_HEADER_ROW))
    )
    return (
        unpivot(df, TAX_HEADER_ROW)
        .filter(is_levy & (F.col("cell") != ""))
        .join(blocks.filter(is_levy).select(*ROW_KEY, "heading"), list(ROW_KEY))
        .select(
            *SHEET_KEY,
            F.col("heading").alias("state_name"),
            date_from_header(F.col("column_head")).alias("tax_date"),
            strict_number("cell").alias("tax"),
        )
        .filter("tax_date IS NOT NULL")
    )


def classify_rows(df: DataFrame) -> DataFrame:
    """Classify each row of a price page as ``data`` or by the reason cleaning drops it."""
    label = F.col("row_label")
    is_banner = F.expr("size(cells) > 1 AND forall(cells, cell -> cell <=> row_label)")
    outcome = (
        F.when(F.col("row_idx") <= TITLE_ROWS, "title")
        .when(blank_to_null(label).isNull(), "blank")
        .when(contains_any(label, PAGE_NOISE_MARKERS), "noise")
        .when(F.col("row_idx") > F.col("first_row_idx"), "repeat")
        .when(label.contains(DATE_MARKER), "header")
        .when(label == NATIONAL_LABEL, "national")
        .when(F.col("_is_banner"), "banner")
        .otherwise("data")
    )
    projected = with_row_label(df).select(
        *ROW_KEY, "row_label", is_banner.alias("_is_banner")
    )
    return flag_duplicate_labels(projected).select(
        *ROW_KEY, "row_label", outcome.alias("outcome")
    )


def audit_layouts(df: DataFrame) -> DataFrame:
    """Report each price page's shape and whether it has exactly one ``DATE`` row and ``Average`` column."""
    is_below_titles = F.col("row_idx") > TITLE_ROWS
    shapes = (
        df.groupBy(*SHEET_KEY, F.size("cells").alias("_width"))
        .count()
        .groupBy(*SHEET_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.max("_width").alias("n_cols"),
            (F.sum("count") - F.max_by("count", "_width")).alias("n_short_rows"),
        )
    )
    header_counts = (
        with_row_label(df)
        .filter(is_below_titles & F.col("row_label").contains(DATE_MARKER))
        .groupBy(*SHEET_KEY)
        .agg(F.count_distinct("row_label").alias("n_headers"))
    )
    average_col_counts = find_marked_columns(df.filter(is_below_titles)).selectExpr(
        *SHEET_KEY, "bigint(size(marked)) AS n_average_cols"
    )
    return (
        shapes.join(header_counts, list(SHEET_KEY), "left")
        .join(average_col_counts, list(SHEET_KEY), "left")
        .fillna(0, ["n_headers", "n_average_cols"])
        .withColumn("is_valid", F.expr("n_headers = 1 AND n_average_cols = 1"))
    )


def get_last_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the label and first value of each sheet's last ``n`` rows, numbered in ``from_end``."""
    leading_cells = df.selectExpr(
        *ROW_KEY, "get(cells, 0) AS row_label", "get(cells, 1) AS first_cell"
    )
    last_rows = top_k_per_group(
        leading_cells, SHEET_KEY, [F.desc("row_idx")], n, "from_end"
    )
    return last_rows.select(*ROW_KEY, "from_end", "row_label", "first_cell")


def profile_cell_values(df: DataFrame) -> DataFrame:
    """Return each distinct cell text with its count and its value parsed as a price and a rate."""
    return (
        df.select(F.explode("cells").alias("cell"))
        .filter("cell IS NOT NULL")
        .groupBy("cell")
        .agg(F.count("*").alias("n_cells"))
        .withColumns(
            {
                "first_number": first_number("cell"),
                "strict_number": strict_number("cell"),
            }
        )
    )


def compare_averages(df: DataFrame) -> DataFrame:
    """Return each row's ``published`` average with the count and mean of its own prices.

    Only sheets with exactly one ``Average`` column can be compared.
    """
    average_columns = (
        find_marked_columns(df)
        .filter("size(marked) = 1")
        .selectExpr(*SHEET_KEY, "marked[0] - 1 _at")
    )

    def parse_price(cell: Column, index: Column) -> Column:
        return F.when((index > 0) & (index != F.col("_at")), first_number(cell))

    return (
        Lookup.of(average_columns)
        .join(with_row_label(df), SHEET_KEY, "inner")
        .withColumn("published", first_number(F.get("cells", "_at")))
        .filter("published IS NOT NULL")
        .withColumn("_prices", F.array_compact(F.transform("cells", parse_price)))
        .selectExpr(
            *ROW_KEY,
            "row_label",
            "published",
            "bigint(size(_prices)) AS n_prices",
            "try_divide(reduce(_prices, 0D, (a, b) -> a + b), size(_prices)) AS mean_price",
        )
    )
