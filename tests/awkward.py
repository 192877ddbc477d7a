"""Small edge-case input tables. All data, including the corrupt files, is synthetic."""

import csv
import html
import io
import json
import random
import zipfile
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from pricepanel.sources.catalog import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

AREAS = ["north", "lake side", "empty"]
GRADES = ["Unleaded", "Premium"]
MARKETS = ["wholesale", "retail_exc_tax", "retail_inc_tax"]
MARKET_LABELS = [
    "Wholesale",
    "Wholesale",
    "Retail (Excl. Tax)",
    "Retail (Incl. Tax)",
    "Marine",
]
LONG_NAME = "GREATER " + "UPPER AND LOWER " * 14 + "ORM"
PLACES = [
    ("ALDERVIK", "VK"),
    ("ALDERVIK", "TL"),
    ("ALDERVIKK", "VK"),
    ("BRÛMHOLM", "HX"),
    ("ST. ÉLVAN'S-SUR-LAC", "RM"),
    ("DENHAM, LOWER", "TL"),
    ("ORM & DISTRICT", "ZO"),
    ('THE "NARROWS"', "ZO"),
    ("KESSAVANE", "ZO"),
    ("MILE 3RD", "XQ"),
    ("\N{DESERET CAPITAL LETTER BEE}ORG", "VK"),
    ("\N{FULLWIDTH LATIN CAPITAL LETTER B}ORG", "VK"),
    ("O", "HX"),
    (LONG_NAME, "RM"),
]
LABELS = [name for name, _ in PLACES] + [
    *(
        "ALDERVK",
        "LADERVIK",
        "Aldervik",
        "BRUMHOLM*",
        "ST ELVANS SUR LAC",
        "KESSAVANE WARD 1",
    ),
    *("KESSAVANE WARD 12", "KESSAVNE", "XORG", "zzz", LONG_NAME[1:], "NEWTOWN"),
]
CELLS = [
    "61.5",
    "70",
    "60.4*",
    "",
    "n/a",
    "1,061.5",
    "-3.5",
    ".5",
    "9.5%",
    "5%%",
    "13d",
    "1e3",
]
HEADERS = [
    "1/5",
    "01/12",
    "1/19*",
    "1/6",
    "2/30",
    "2/29",
    "13/1",
    "Average",
    "",
    "soon",
]
NOISE_LABELS = [
    "Upland Ave(S)",
    "S-Simple mean",
    "prices as of nine",
    "NATIONAL AVERAGE",
    "",
    "Average",
]
DAYS = [date(2017, 11, 21) + timedelta(weeks=week) for week in range(10)]
DAYS += [date(2017, 12, 27), date(2016, 2, 29), date(2017, 5, 5), date(2017, 8, 15)]


def arrow_table(name, rows):
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder, rows_by_table):
    for name, rows in rows_by_table.items():
        pq.write_table(arrow_table(name, rows), f"{folder}/{name}.parquet")


def tables(seed=7):
    """Generate rows for every input table, guaranteeing only each table's data contract."""
    rng = random.Random(seed)
    cities = [(name.title(), state) for name, state in PLACES]
    cities += [(f"Remote {i}", "HX") for i in range(5)] + [("Island", "VK")]
    return {
        "price_pages": list(_generate_pages(rng)),
        "price_workbooks": list(_generate_workbooks(rng)),
        "tax_reports": list(_generate_tax_reports(rng)),
        "gazetteer_files": list(_generate_gazetteers(rng)),
        "region_files": [
            (
                "provinces.json",
                '{"VK": "VESKARA", "TL": "TOLMERE OF THE COAST", "ZO": "x"}',
            ),
            (
                "territories.json",
                '{"VK": "Loser", "HX": "H\\u00e2xendal", "RM": "run-marrow"}',
            ),
            (
                "tax_headings.json",
                '{"Veskara": "VK", "Tolm\\u00e8re": "TL", "Haxendal": "HX"}',
            ),
            ("other.json", '{"XQ": "IGNORED"}'),
        ],
        "route_responses": list(_generate_responses(rng, cities)),
        "sheet_rows": list(_generate_sheet_rows(rng)),
        "raw_prices": _shuffle_with_duplicates(rng, _generate_quotes(rng)),
        "name_reviews": [
            (
                review_id,
                rng.choice([*LABELS, "", None]),
                rng.choice([*LABELS, "", None]),
                verdict,
            )
            for review_id, verdict in enumerate(
                rng.choices([0, 1, None, 7], k=120), start=-5
            )
        ],
        "panel_prices": _shuffle_with_duplicates(rng, _generate_panel(rng, cities)),
        "tax_rates": _shuffle_with_duplicates(rng, _generate_rates(rng)),
        "city_distances": _shuffle_with_duplicates(rng, _distances(rng, cities)),
    }


def page(grid, rng):
    """Render a grid as malformed HTML, with markup to be ignored before and after the table."""

    def render_cell(text):
        text = html.escape(text)
        return rng.choice(
            [
                f"<td>{text}</td>",
                f"<TH class=n>&nbsp;{text}\n",
                f"<td title='a > <td>'><b>{text}</b><!-- <td>no --></TD>",
                f'<td data-colspan="3" colspan=1>{text}',
            ]
        )

    rows = [
        (
            f'<tr><td colspan="{len(row)}">{html.escape(row[0])}</td></tr>'
            if len(row) > 1 and len(set(row)) == 1
            else "<TR height=17>"
            + "".join(map(render_cell, row))
            + rng.choice(["", "</tr>"])
        )
        for row in grid
    ]
    prefix = (
        '<!DOCTYPE html><SCRIPT>s = "<table><tr><td>x<p>y</p>"</SCRIPT><style>p > a {}</style>'
        '<!-- <table><tr><td>old</table><p>old --><P class="a>b"> Fuel&nbsp;<b>&amp;lt;</b> 1 < 2 '
        "<pre>kept</pre>&#233;&#xDC;<br>next&nbsp;<table border=0>"
    )
    suffix = "</table><table><tr><td>second</table><div><p>one<p></p>outside</div><p>&bogus; open"
    return prefix + "\n".join(rows) + rng.choice([suffix, suffix, ""])


def workbook(grid, rng):
    """Serialize a grid as an XLSX file whose first sheet is stored in ``sheet2.xml``."""
    shared_strings = []

    def render_cell(address, text):
        if text == "n/a":
            return f'<c r="{address}" t="e"><v>#N/A</v></c>'
        if text.replace(".", "").isdigit():
            return f'<c r="{address}">{rng.choice(["", "<f>1+1</f>"])}<v>{text}</v></c>'
        prefix = html.escape(" " + text[:2])
        suffix = html.escape(text[2:] + " ")
        runs = rng.choice(
            [
                f"<t>{prefix}{suffix}</t>",
                f"<r><t>{prefix}</t></r><r><t>{suffix}</t></r>",
            ]
        )
        if rng.random() < 0.5:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows = "".join(
        f'<row r="{row_idx}">'
        + "".join(
            render_cell(f"{chr(65 + i)}{row_idx}", text)
            for i, text in enumerate(row)
            if text or i % 2
        )
        + "</row>"
        for row_idx, row in enumerate(grid, start=1)
        if row
    )
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    members = {
        "xl/workbook.xml": f'<workbook {main_ns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Prices" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_ns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_ns}><sheetData>{rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_ns}>{''.join(shared_strings)}</sst>",
    }
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return payload.getvalue()


def _random_timestamp(rng):
    return datetime(2018, 1, 1) + timedelta(
        hours=rng.choice([-900, -168, -1, 0, 168, 169])
    )


def _shuffle_with_duplicates(rng, rows):
    rows = list(rows)
    return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def _generate_price_grid(rng):
    def make_header():
        label = rng.choice(["2016 DATE", "2016 DATE", "2017 DATE (next)", "DATE"])
        return [label, "1/5", *rng.sample(HEADERS, 5)]

    body = [
        [
            rng.choice(LABELS + NOISE_LABELS),
            *rng.choices(CELLS, k=rng.choice([0, 3, 6, 6, 7])),
        ]
        for _ in range(10)
    ]
    body += [["WEST"] * 7, [], ["NEWTOWN", "1", "NEWTOWN"], ["NEWTOWN", "2", "Average"]]
    body += [make_header() for _ in range(rng.choice([0, 0, 1]))]
    rng.shuffle(body)
    return [
        ["2001 DATE", "Average"],
        ["Cents"],
        *[make_header()][: rng.choice([0, 1, 1, 1, 1])],
        *body,
    ]


def _generate_tax_grid(rng):
    dates = [
        "2016-01-01",
        "2016/1/10",
        "2017-02-30",
        "2016-01-01",
        "soon",
        "",
        "2017/01/06",
    ]
    grid = [["Levies"], ["Gasoline", "1"], [""], ["", *rng.sample(dates, 6)]]
    for section_idx in range(6):
        headings = ["Veskara", "Tolmère", "Haxendal", "Jurnavik", "Gasoline", " "]
        labels = [
            "",
            rng.choice(headings),
            "Gasoline, clear",
            "gasoline",
            "Aviation\nGasoline",
        ]
        for label in labels[
            rng.choice([0, 2]) if section_idx == 0 else 0 : rng.choice([1, 3, 3, 4, 5])
        ]:
            grid.append(
                [
                    label,
                    *rng.choices([*CELLS, "NA", "70", "70"], k=rng.choice([4, 6, 7])),
                ]
            )
    return grid


def _generate_pages(rng):
    page_ids = count(1)
    for _ in range(30):
        area = rng.choice(AREAS[:2])
        grade = rng.choice(GRADES)
        market = rng.choice(MARKET_LABELS).replace(" ", "%20")
        frequency, year = rng.choice(
            [("WEEKLY", 2016), ("WEEKLY", 2016), ("DAILY", 2016)]
        )
        year = rng.choice([year, year, year, 2009])
        stem = f"{grade}_{market}_{frequency}_{year}"
        url = f"https://reports.example/{area}/{stem.replace('_', '/')}/{stem}.htm"
        for _ in range(2):
            invalid_bodies = [
                None,
                "",
                "<table></table><table><tr><td>x",
                "<table><tr>",
            ]
            body = (
                page(_generate_price_grid(rng), rng)
                if rng.random() < 0.8
                else rng.choice(invalid_bodies)
            )
            attempt = rng.choice([1, 2])
            status = rng.choice([200, 200, 200, 503, None])
            source = area, frequency, year, grade, market, url
            yield next(page_ids), *source, attempt, status, _random_timestamp(rng), body


def _generate_workbooks(rng):
    for file_id in range(24):
        area = rng.choice(AREAS)
        grade = rng.choice(GRADES)
        market = rng.choice(MARKET_LABELS)
        payload = workbook(
            _generate_price_grid(rng)[: rng.choice([0, 2, 99, 99, 99])], rng
        )
        payload = rng.choice(
            [payload] * 6 + [b"", payload[:200], b"<html>Sign in</html>"]
        )
        file_name = f"{area}/{grade}_{market}_WEEKLY_2017.xlsx"
        yield file_id, area, 2017, grade, market, file_name, _random_timestamp(
            rng
        ), payload


def _generate_tax_reports(rng):
    for report_id in range(14):
        grid = _generate_tax_grid(rng)
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])).writerows(
            grid
        )
        file_type = rng.choice(["csv", "csv", "html", "html", "pdf"])
        body = (
            page(grid, rng)
            if file_type == "html"
            else "\N{BYTE ORDER MARK}" + buffer.getvalue()
        )
        yield report_id, file_type, rng.choice([2016, 2019]), _random_timestamp(
            rng
        ), body
    for report_id, body in enumerate([None, "", "a,b"], start=20):
        yield report_id, "csv", 2020, _random_timestamp(rng), body


def _generate_gazetteers(rng):
    edge_case_entries = [
        [],
        ["ALONE"],
        [None, "VK"],
        ["", "VK"],
        ["NAMED", ""],
        ["KESSAVANE", "ZO", "x"],
    ]
    for file_id in range(5):
        entries = edge_case_entries + PLACES[file_id::5]
        rng.shuffle(entries)
        landed_at = datetime(2017 + file_id % 2, 1, 1)
        yield file_id, AREAS[file_id // 3], landed_at, json.dumps(
            entries, indent=file_id or None
        )
    invalid_bodies = [
        None,
        "",
        "{}",
        '["A"]',
        '[["CUT", "VK"], ["OF',
        '[["SEVEN", 7]]',
        '[["TAIL", "VK"]] x',
    ]
    for file_id, body in enumerate(invalid_bodies, start=10):
        yield file_id, AREAS[2], _random_timestamp(rng), body


def _generate_responses(rng, cities):
    for response_id in range(260):
        origin, destination = sorted(
            rng.choices(cities[:14], k=2), reverse=rng.random() < 0.1
        )
        distance_text = rng.choice(
            ["1,234 mi", "92.5 mi", "12 mi", "12 mi", "450 ft", "7", "far away"]
        )
        element = rng.choice(
            [{"distance": {"value": 1609, "text": distance_text}}] * 5 + [{}]
        )
        response = {
            "from": ["Orm & <District>"],
            "rows": [{"elements": [element]}],
            "status": "OK",
        }
        body = json.dumps(response, indent=rng.choice([None, 1]))
        html_body = f"<html><!-- <p>{{}}</p> --><body><P>{html.escape(body)}</p><p>{{}}</p></html>"
        invalid_bodies = [
            None,
            body[:-1],
            body + " x",
            "[]",
            '{"rows": 5, "status": "QUOTA"}',
            "",
            "<b>no",
        ]
        body = rng.choice([body, " " + body, html_body, rng.choice(invalid_bodies)])
        attempt = rng.choice([1, 2])
        status = rng.choice([200, 200, 200, 500, None])
        yield response_id, *origin, *destination, "link", attempt, status, _random_timestamp(
            rng
        ), body


def _generate_sheet_rows(rng):
    for sheet_id in range(18):
        layout = rng.choice(["page", "page", "workbook", "tax"])
        source = (
            (None, 2016, None, None)
            if layout == "tax"
            else ("north", 2016, "Premium", None)
        )
        for row_idx, row in enumerate(
            _generate_tax_grid(rng) if layout == "tax" else _generate_price_grid(rng), 1
        ):
            if rng.random() < 0.93:
                cells = [None if rng.random() < 0.05 else text for text in row]
                yield sheet_id, row_idx, layout, *source, cells
    yield 99, 4, "page", None, 2016, None, None, []


def _generate_quotes(rng):
    for quote_id in range(900):
        label = rng.choice(
            [*LABELS, "", " KESSAVANE "] if quote_id % 3 else ["KESSAVANE"]
        )
        price_date = rng.choice([*DAYS[4:8], None])
        price = rng.choice([None, 0.0, 61.5, 70.25, 99.9])
        received_at = (
            datetime(2018, 3, 1)
            if label in ("LADERVIK", "O")
            else _random_timestamp(rng)
        )
        source = rng.choice(AREAS), 2017, rng.choice(GRADES), rng.choice(MARKETS)
        yield quote_id, *source, price_date, label, price, received_at


def _generate_panel(rng, cities):
    for _ in range(3000):
        name, state = rng.choice(cities + [("Kessavane", "ZO")] * 10)
        price_date = rng.choice([*DAYS, None])
        market = rng.choice(["wholesale", *MARKETS])
        is_unpriced = market == "wholesale" and name.startswith(
            ("Remote", "Island", "Alder")
        )
        price = rng.choice([round(rng.uniform(60, 130), 1)] * 40 + [0.0, 0.1 + 0.2])
        price = None if is_unpriced or rng.random() < 0.45 else price
        label = rng.choice([name, name, f" {name}\r\nward\\", "NA", "", "#1\rb"])
        state_name = rng.choice([f"State, {state}"] * 5 + [None])
        year = price_date.year if price_date and rng.random() < 0.95 else 2015
        source = rng.choice(AREAS), year, price_date, rng.choice(GRADES), market
        yield name, state, state_name, label, *source, price, _random_timestamp(rng)


def _generate_rates(rng):
    effective_dates = [
        date(2016, 1, 1),
        date(2017, 12, 5),
        date(2017, 12, 6),
        date(2017, 12, 31),
        None,
    ]
    for state in ["VK", "TL", "HX", "ZO", "ZZ"]:
        for effective_date in rng.choices(effective_dates, k=6):
            yield state, state.lower(), effective_date, rng.choice(
                [10.0, 10.0, 12.5, 17.0, None]
            )
    yield "RM", "rm", date(2018, 1, 9), None


def _distances(rng, cities):
    core_cities = cities[:14]
    remote_cities = cities[13:19]
    for _ in range(230):
        yield *rng.choice(core_cities), *rng.choice(core_cities), rng.choice(
            [None, 0.0, 5.0, 5.0, 9.5, 80.0]
        )
    for destination, origin in zip(remote_cities, remote_cities[1:]):
        yield *origin, *destination, 3.25
    yield *remote_cities[0], *remote_cities[3], 500.0
    yield *core_cities[0], *core_cities[5], -1.0
    yield "Crossroads", "ZZ", *core_cities[1], 0.0
    yield "Nowhere", "ZZ", "Elsewhere", "ZZ", None
