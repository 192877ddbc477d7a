"""Reference implementations of cell parsing, name matching and file format readers."""

import io
import json
import re
import zipfile
from datetime import date
from functools import cache
from html import unescape
from html.parser import HTMLParser


def first_number(text):
    match = re.search(r"-?(\d[\d,]*(\.\d+)?|\.\d+)", text or "", re.ASCII)
    return float(match[0].replace(",", "")) if match else None


def decimal(text):
    return (
        float(text)
        if re.fullmatch(r"-?(\d+(\.\d+)?|\.\d+)", text or "", re.ASCII)
        else None
    )


def make_date(*parts):
    try:
        return date(*map(int, parts))
    except (TypeError, ValueError):
        return None


def parse_month_day(year, text):
    match = re.match(r"(\d\d?)/(\d\d?)", text or "")
    return match and make_date(year, *match.groups())


def title(text):
    if text is None:
        return None
    result, in_word = "", False
    for i, char in enumerate(text):
        result += char.lower() if in_word else char.upper()
        is_inner_punct = (
            char in "'." and text[i - 1 : i].isalpha() and text[i + 1 : i + 2].isalpha()
        )
        in_word = char.isalnum() or is_inner_punct
    return result


@cache
def jaro_winkler(a, b):
    match_window = max(0, max(len(a), len(b)) // 2 - 1)
    matched_indices, matched_chars = set(), []
    for i, char in enumerate(a):
        for j in range(max(0, i - match_window), min(len(b), i + match_window + 1)):
            if j not in matched_indices and b[j] == char:
                matched_indices.add(j)
                matched_chars.append(char)
                break
    matches = len(matched_chars)
    if matches == 0:
        return 0.0
    transpositions = (
        sum(char != b[j] for char, j in zip(matched_chars, sorted(matched_indices)))
        // 2
    )
    jaro = (
        matches / len(a) + matches / len(b) + (matches - transpositions) / matches
    ) / 3
    prefix_len = max(n for n in range(min(4, len(a), len(b)) + 1) if a[:n] == b[:n])
    return jaro + 0.1 * prefix_len * (1 - jaro) if round(jaro, 9) > 0.7 else jaro


def rank_places(label, places):
    scored = [(name, state, jaro_winkler(label, name)) for name, state in set(places)]
    return sorted(scored, key=lambda place: (-round(place[2], 9), place))


class _HtmlEventParser(HTMLParser):
    """Parse an HTML page into a list of (tag, attributes) and (None, text) events."""

    def __init__(self, page):
        super().__init__()
        self.events = []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.events.append((tag, dict(attrs)))

    def handle_endtag(self, tag):
        self.events.append((f"/{tag}", {}))

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.events.append((None, data))


@cache
def html_grid(page):
    events = _HtmlEventParser(page).events
    tags = [tag for tag, _ in events] + ["table", "/table"]
    start = tags.index("table")
    rows, in_cell = [], False
    for tag, content in events[start : tags.index("/table", start)]:
        if tag is None and in_cell:
            rows[-1][-1][0] += content
        elif tag in ("tr", "td", "th", "/tr", "/td", "/th"):
            in_cell = tag in ("td", "th")
            if tag == "tr":
                rows.append([])
            if in_cell:
                rows[-1].append(["", int(content.get("colspan", 1))])
    return _pad_rows(
        [
            [text.strip() for text, colspan in row for _ in range(colspan)]
            for row in rows
        ],
        "",
    )


def html_paragraphs(page):
    paragraphs, in_paragraph = [], False
    for tag, content in _HtmlEventParser(page).events:
        if tag is None and in_paragraph:
            paragraphs[-1] += content
        elif tag and tag.strip("/") in ("p", "div", "table"):
            in_paragraph = tag == "p"
            paragraphs += [""] * in_paragraph
    return [text.strip() for text in paragraphs]


@cache
def csv_grid(text):
    field_pattern = r'"(?:[^"]|"")*"|[^,\r\n]*'
    rows = []
    for line in re.findall(r'(?:"[^"]*"|[^\r\n])+', text.lstrip("\N{BYTE ORDER MARK}")):
        fields = re.findall(f",({field_pattern})", "," + line)
        fields = [
            (f[1:-1].replace('""', '"') if f.startswith('"') else f).strip()
            for f in fields
        ]
        rows.append([None if f in ("", "NA") else f for f in fields])
    return _pad_rows(rows, None)


@cache
def xlsx_grid(payload):
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
    except zipfile.BadZipFile:
        return None

    def read_part(name):
        return archive.read(f"xl/{name}").decode()

    def extract_text(xml):
        return unescape("".join(re.findall(r"<[tv]\b[^>]*>([^<]*)", xml))).strip()

    rel_id = re.search(r'r:id="(\w+)"', read_part("workbook.xml"))[1]
    sheet_path = re.search(
        f'Id="{rel_id}"[^>]*Target="([^"]+)"', read_part("_rels/workbook.xml.rels")
    )[1]
    shared_strings = [
        extract_text(xml)
        for xml in re.findall("(?s)<si>(.*?)</si>", read_part("sharedStrings.xml"))
    ]
    cells = {}
    cell_pattern = r'(?s)<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
    for col_letters, row, cell_type, xml in re.findall(
        cell_pattern, read_part(sheet_path)
    ):
        text = (
            shared_strings[int(extract_text(xml))]
            if cell_type == "s"
            else extract_text(xml)
        )
        if text and cell_type != "e":
            cells[
                int(row),
                sum((ord(c) - 64) * 26**i for i, c in enumerate(col_letters[::-1])),
            ] = text
    n_rows, n_cols = (max(axis) for axis in zip((0, 0), *cells))
    return [[cells.get((r + 1, c + 1)) for c in range(n_cols)] for r in range(n_rows)]


def parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _pad_rows(rows, fill_value):
    return [row + [fill_value] * (max(map(len, rows)) - len(row)) for row in rows]
