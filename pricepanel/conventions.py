"""Constants describing the published reports, and shared key column definitions."""

from __future__ import annotations

from dataclasses import dataclass

GRADES = ("Unleaded", "Premium")

WHOLESALE = "wholesale"
RETAIL_EXC_TAX = "retail_exc_tax"
RETAIL_INC_TAX = "retail_inc_tax"

# The publisher's market labels and their codes.
MARKET_CODES = {
    "Retail (Incl. Tax)": RETAIL_INC_TAX,
    "Retail (Excl. Tax)": RETAIL_EXC_TAX,
    "Wholesale": WHOLESALE,
}

# Substrings that identify a row label as a zone average or a footnote.
WORKBOOK_NOISE_MARKERS = ("(S)", "(V)", "(P)", "S-Simple")
PAGE_NOISE_MARKERS = (*WORKBOOK_NOISE_MARKERS, "prices as of", "To print")

# Text that identifies a price page's header row, summary column and summary row.
DATE_MARKER = "DATE"
AVERAGE_MARKER = "Average"
NATIONAL_LABEL = "NATIONAL AVERAGE"

# Text that identifies the levy to extract from a tax report.
LEVY_MARKER = "Gasoline"

# Row positions (1-based).
TITLE_ROWS = 2
PRICE_HEADER_ROW = 3
TAX_HEADER_ROW = 4

# Lookup files for state names (in order of precedence) and tax report headings.
STATE_FILES = ("provinces.json", "territories.json")
TAX_HEADING_FILE = "tax_headings.json"

# States highlighted in reports and charts.
WESTERN_STATES = ("VK", "TL", "HX", "RM")
HIGHLIGHTED_STATE = "VK"

# File format of each edition of the tax history.
TAX_FORMAT_BY_EDITION = {2016: "html", 2019: "csv"}

REPORT_BASE_URL = "https://reports.example"
ROUTE_SERVICE_URL = "https://routes.example/json"

# Number of nearest cities considered when imputing a price.
NEIGHBOUR_COUNT = 10

# City names are not unique, so a city is always keyed by name and state.
CITY = ("city_name", "state")
ORIGIN_KEY = ("city_name_origin", "state_origin")
DESTINATION_KEY = ("city_name_destination", "state_destination")
CITY_PAIR_KEY = (*ORIGIN_KEY, *DESTINATION_KEY)
PANEL_KEY = (*CITY, "price_date", "grade")
SERIES_KEY = (*CITY, "grade", "market")


@dataclass(frozen=True)
class ReportYearRanges:
    """Inclusive range of publication years for each report type."""

    daily_pages: tuple[int, int] = (2016, 2018)
    weekly_pages: tuple[int, int] = (2000, 2016)
    workbooks: tuple[int, int] = (2017, 2018)
    # Weekly pages from earlier years are archived and audited, but excluded from the panel.
    clean_pages_from: int = 2010
    # If set, the panel includes only pages and workbooks from these years.
    panel: tuple[int, int] | None = None
