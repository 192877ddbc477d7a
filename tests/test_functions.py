"""Tests for column expressions with hand-computed results. Malformed HTML and JSON are synthetic."""

from datetime import date
from html import unescape
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from pricepanel.functions.dates import date_from_header, date_from_parts
from pricepanel.functions.json_text import (
    get_json_field,
    parse_json_object,
    string_lists,
    string_map,
)
from pricepanel.functions.markup import decode_entities, paragraphs
from pricepanel.functions.numbers import decimal_number, first_number, strict_number
from pricepanel.functions.text import contains_any, title_case
from pricepanel.sources.manifest import market_code
from tests.support import evaluate_column_function

CASES = {
    "first number": (
        first_number,
        {
            "1,234 mi": 1234,
            "2016 DATE": 2016,
            "60.4*": 60.4,
            "$-3.5": -3.5,
            ".5": 0.5,
            "1e3": 1,
            "n/a": None,
            "": None,
            "\N{ARABIC-INDIC DIGIT THREE}": None,
        },
    ),
    "strict number": (
        strict_number,
        {
            "9.5%": 9.5,
            "%-1": -1,
            "5%%": None,
            "13d": None,
            "1,3": None,
            "7\n": None,
            "NaN": None,
        },
    ),
    "decimal number": (
        decimal_number,
        {"110.5": 110.5, "9%": None, " 9": None, "1E2": None},
    ),
    "date from parts": (
        lambda text: date_from_parts(F.lit(2017), text),
        {
            "1/5": date(2017, 1, 5),
            "01/05": date(2017, 1, 5),
            "1/5*": date(2017, 1, 5),
            "2/29": None,
            "0/1": None,
            "Average": None,
        },
    ),
    "year from a label": (
        lambda text: date_from_parts(first_number(text), F.lit("2/29")),
        {
            "2016 DATE": date(2016, 2, 29),
            "DATE": None,
            "2016.5": None,
            "99999999999": None,
        },
    ),
    "date from header": (
        date_from_header,
        {
            "2016-04-01": date(2016, 4, 1),
            "2016/4/1": date(2016, 4, 1),
            "2016-02-30": None,
            "2016": None,
            "Notes": None,
        },
    ),
    "title case": (
        title_case,
        {
            "ST. ÉLVAN'S-SUR-LAC (METRO)": "St. Élvan's-Sur-Lac (Metro)",
            "ISLE OF PERRAVEL": "Isle Of Perravel",
            " a.b  3RD 'x' 4'S a_b": " A.b  3rd 'X' 4'S A_B",
            "E\N{COMBINING ACUTE ACCENT}LVAN": "E\N{COMBINING ACUTE ACCENT}lvan",
            "": "",
        },
    ),
    "market code": (
        market_code,
        {
            "Retail%20(Incl.%20Tax)": "retail_inc_tax",
            "Retail (Excl. Tax)": "retail_exc_tax",
            "wholesale": None,
        },
    ),
    "literal fragments": (
        lambda text: contains_any(text, ["(S)", "S-Simple", "as of"]),
        {"Ave(S)": True, "S": False, "s-simple": False, "prices as of": True},
    ),
    "entities": (
        decode_entities,
        {
            "&Eacute;&#212;&#xDC;&apos;&#x1F600;": "ÉÔÜ'\N{GRINNING FACE}",
            "&amp;lt; amp": "&lt; amp",
            "R&D & &#0;&#xD800;&#99999999;": "R&D & " + "\N{REPLACEMENT CHARACTER}" * 3,
            "&AMP;&ccaron;&lpar;&#150;&#146;": "&č(–’",
        },
    ),
    "paragraphs": (
        paragraphs,
        {
            "<P a='>'>one<br>two&nbsp;<p> </p>no<p>a  b<div>no": ["onetwo", "", "a  b"],
            "<!-- <p>no --><script><p>no</script><a title='<p>'><pre>no</pre>": [],
            "<p>a<!-- </p> -->b<table><td>no": ["ab"],
            "<p>cut <b title='x > y": ["cut"],
            "<p>" + "<b>x</b>" * 30_000: ["x" * 30_000],
        },
    ),
    "lists of strings": (
        string_lists,
        {
            ' [["\\u00c9", null, "\\""], []] ': [["É", None, '"'], []],
            "[" + '["a"],' * 50_000 + "[]]": [["a"]] * 50_000 + [[]],
            '[["a", 1]]': None,
            "[['a']]": None,
            '[["a"]] x': None,
            '[["a"], ["b': None,
        },
    ),
    "map of strings": (
        string_map,
        {'{"a": "b"}': [("a", "b")], '{"a": "b"': None, "[]": None},
    ),
    "field of an object": (
        lambda text: get_json_field(parse_json_object(text), "a[0].b", "int"),
        {
            '{"z": 1, "a": [{"b": 7}]}\n': 7,
            '{"a": 7}': None,
            '{"a": [{"b": 7}]} {}': None,
            '{"a": [{"b": 7}], "c": {}': None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_function_returns_expected_values_and_propagates_nulls(spark, name):
    function, expected = CASES[name]
    assert evaluate_column_function(spark, function, [*expected, None]) == {
        **expected,
        None: None,
    }


def test_decode_entities_matches_html_unescape(spark):
    boundary_codes = [
        0xD7FF,
        0xDFFF,
        0xE000,
        0xFDD0,
        0xFDEF,
        0xFEFF,
        0xFFFD,
        0xFFFE,
        0x1FFFF,
        0x10FFFF,
    ]
    templates = ["&#{};", "&#x{:X}g", "&#000000000{}a", "&#X{:x};"]
    texts = [
        template.format(code)
        for code in [*range(300), *boundary_codes, 2**70]
        for template in templates
    ]
    texts += [f"&{name}{suffix}" for name in html5 for suffix in ("", "it;")]
    texts += ["&", "&;", "&#", "&#x;", "&#a", "&&amp", "&unknown;", "&amp-x;", "&éa;"]
    assert evaluate_column_function(spark, decode_entities, texts) == {
        text: unescape(text) for text in texts
    }
