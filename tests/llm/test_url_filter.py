"""Test URL filtering against a brute-force reference that checks every rule for every URL."""

import random
import re

import pytest

from pricepanel.llm.queries import URL_RULES, url_verdicts
from pricepanel.llm.queries_sql import URL_VERDICTS_SQL
from pricepanel.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.together

RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]
PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://.com/",
        "http://example.com./en/",
    ),
    *(
        "HTTP://WWW.EXAMPLE.COM/en/A",
        "http://example.com/EN/",
        "http://ÉXAMPLE.com/en/",
    ),
    *(
        "http://example.com?next=/en/",
        "http://example.com#/en/",
        "http://example.com:80/en/",
    ),
    *(
        "http://myexample.com/en/",
        "http://www.example.com.net/fr/",
        "a://b://example.com/en/",
    ),
    *(
        "http://a.b.net/es/\n1?x",
        "http://net/es",
        "http://a.www.example.com/en/" + "é" * 9000,
    ),
]


def reference_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_sample_pages_match_reference_sql(spark, sample_folder):
    result_df = url_verdicts(spark, sample_folder)
    assert_same_rows(
        collect_rows(result_df), run_reference_sql(sample_folder, URL_VERDICTS_SQL)
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("html|Python|Arrow|Pandas|NestedLoop|Cartesian", plan)


def test_handles_edge_case_urls_duplicate_rows_and_clashing_columns(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (7, EDGE_CASE_URLS[7]),
        (7, "http://net/fr/"),
        (None, "x://com/"),
    ]
    pages_df = with_clashing_columns(
        create_df(spark, PAGES_SCHEMA, pages), "HOST", "rule", "verdict"
    )
    result_df = apply_url_rules(pages_df, create_rules_df(spark, URL_RULES))
    expected = [(page_id, *reference_verdict(url, URL_RULES)) for page_id, url in pages]
    assert_same_rows(collect_rows(result_df.select(RESULT_COLUMNS)), expected)
    assert_clashing_columns_preserved(result_df)


def test_handles_many_nested_rules_and_skewed_urls(shuffling_spark):
    rng = random.Random(3)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/x", "/", "/xy", "/é"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(150)
    ]
    rules += [("block", "a", "b."), ("block", "b", "/x#")]
    urls = ["http://{}{}".format(*random_host_and_path()) for _ in range(1000)] + [
        "http://a.b/x"
    ] * 500
    result_df = apply_url_rules(
        create_df(shuffling_spark, PAGES_SCHEMA, enumerate(urls)),
        create_df(shuffling_spark, RULES_SCHEMA, rules),
    )
    expected = [
        (page_id, *reference_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert_same_rows(collect_rows(result_df.select(RESULT_COLUMNS)), expected)


def test_handles_rules_with_null_fields(spark):
    rules = [("allow", "A.org", None), (None, "b.org", "/")]
    rules += [("allow", None, "/"), ("allow", "", "")]
    pages_df = create_df(
        spark, PAGES_SCHEMA, enumerate(["x://a.org", "x://b.org/", None])
    )
    result_df = apply_url_rules(
        pages_df, create_df(spark, RULES_SCHEMA, rules), default="block"
    )
    expected = [(0, "a.org", "allow"), (1, None, "block"), (2, None, "block")]
    assert_same_rows(
        collect_rows(result_df.select("page_id", "rule", "verdict")), expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        create_df(spark, PAGES_SCHEMA, []), create_rules_df(spark, URL_RULES)
    ).isEmpty()
    result_df = apply_url_rules(
        create_df(spark, PAGES_SCHEMA, [(1, "x://com/")]), create_rules_df(spark, [])
    )
    assert collect_rows(result_df.select(RESULT_COLUMNS)) == [
        (1, "com", "/", None, "allow")
    ]
