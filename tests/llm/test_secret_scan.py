"""Test the secret scanner against a reference that runs each regex over the full text.

Every credential here is either fake or the published example for its format.
"""

import random
import re
import string
import zlib
from hashlib import sha256

import pytest

from pricepanel.llm.queries import secret_spans
from pricepanel.llm.queries_sql import SECRET_COUNTS_SQL
from pricepanel.llm.secret_rules import RULES, SecretRule, passes_bech32
from pricepanel.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    run_reference_sql,
    with_clashing_columns,
    write_tables,
)
from tests.llm.test_key_blocks import KEYS
from tests.support import assert_same_rows, collect_rows

ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)

# Secret kind -> (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (f"(?ai){ASSIGNMENT}", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def host_token(body):
    digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    crc = zlib.crc32(body)
    return f"ghp_{body.decode()}" + "".join(
        digits[crc // 62**i % 62] for i in range(5, -1, -1)
    )


CHECKSUMMED_SECRETS = [
    ("host_token", host_token(b"MadeUpForTheTest" + b"z" * 14)),
    (
        "age_key",
        "AGE-SECRET-KEY-1GFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPQ4EGAEX",
    ),
    ("wallet_key", "5HueCGU8rMjxEXxiPuD5BDku4MkFqeZyd4dZ1jvhTVqvbTLvyTJ"),
    ("card", "4111111111111111"),
    ("card", "5555-5555-5555-4444"),
    ("card", "3782 822463 10005"),
]

TEXT_FRAGMENTS = [
    *("password", "PassWd", "secret", "TOKEN", "api_key", "ApiKey", "toKen", "ſecret"),
    *(
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "-",
        "é",
        "🙂",
        "İ",
        "abc",
        "hunter2",
        "g",
        "A",
    ),
    *("oken", "AKIA", "akia", "MADEUP01", "0123456789ab", "abcdef", "4111"),
    *dict(CHECKSUMMED_SECRETS).values(),
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def random_texts(n_texts):
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(2, 40)))
        for _ in range(n_texts)
    ]


def test_prefilter_has_no_false_negatives():
    scanner, seen_kinds = SecretScanner(RULES), set()
    texts_with_keys = [
        f"{text}{key}{text}" for text in random_texts(300) for _, key in KEYS
    ]
    for text in random_texts(20_000) + texts_with_keys:
        expected = [
            (match.start(), rule_index, rule.kind, match.end())
            for rule_index, rule in enumerate(RULES)
            for match in filter(
                rule.is_valid, re.finditer(rule.pattern, text, re.ASCII)
            )
        ]
        actual = scanner.scan(text)
        assert actual == [
            (kind, start, end) for start, _, kind, end in sorted(expected)
        ]
        seen_kinds |= {kind for kind, *_ in actual}
    assert seen_kinds == {rule.kind for rule in RULES}


def test_prefilter_has_no_hits_on_plain_prose():
    assert not list(SecretScanner(RULES).hits(random_text(random.Random(2), 50_000)))


@pytest.mark.parametrize(("kind", "secret"), CHECKSUMMED_SECRETS)
def test_checksum_rejects_single_character_changes(kind, secret):
    scanner = SecretScanner(RULES)
    assert scanner.scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    for i, char in enumerate(secret):
        corrupted = secret[:i] + ("7" if char != "7" else "8") + secret[i + 1 :]
        assert scanner.scan(corrupted) == []


def test_bech32_published_test_vectors():
    assert passes_bech32("A12UEL5L") and not passes_bech32("A12UEL5M")
    assert passes_bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")


def test_match_below_min_length_still_consumes_input():
    assert SecretScanner(RULES).scan("secret=token: hunter2") == []


def assert_query_matches_reference(spark, folder):
    texts_by_id = dict(run_reference_sql(folder, "SELECT doc_id, text FROM documents"))
    rows = collect_rows(secret_spans(spark, folder))
    for doc_id, *counts, digest, spans in rows:
        expected = reference_spans(texts_by_id.pop(doc_id))
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.split(":")[0] in REFERENCE_RULES
        ] == expected
    assert not texts_by_id
    return rows


@pytest.mark.together
def test_sample_documents_match_reference(spark, sample_folder):
    counts = [row[:4] for row in assert_query_matches_reference(spark, sample_folder)]
    assert any(row[1] for row in counts)
    assert_same_rows(counts, run_reference_sql(sample_folder, SECRET_COUNTS_SQL))


@pytest.mark.together
def test_edge_case_and_long_texts_match_reference(spark, tmp_path):
    long_texts = [
        f"token{filler * 200_000}token=abcdef"
        for filler in ("a", " ", "token=", "🙂", "0")
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts, *random_texts(300)]
    docs = [(doc_id, text, None, None, 0) for doc_id, text in enumerate(texts)]
    assert_query_matches_reference(spark, write_tables(tmp_path, documents=docs))


@pytest.mark.together
def test_redaction_handles_duplicate_rows_and_clashing_columns(spark):
    text = f"🙂 token = '{'ab12' * 8}' then AKIA{'MADEUP01' * 2}, end"
    docs_df = documents(
        spark, [(None, text), (None, text), (1, None), (2, ""), (3, "clean")]
    )
    redacted_df = redact_secrets(with_clashing_columns(docs_df, "secrets"))
    expected = ["🙂 <assign>' then <access>, end"] * 2 + [None, "", "clean"]
    assert_same_rows(collect_rows(redacted_df.select("text")), zip(expected))
    rescanned_df = find_secrets(redacted_df)
    assert collect_rows(rescanned_df.select("secrets")) == [([],)] * 5
    assert_clashing_columns_preserved(rescanned_df)
    assert (
        find_secrets(docs_df.limit(0)).collect()
        == redact_secrets(docs_df.limit(0)).collect()
        == []
    )


@pytest.mark.together
def test_custom_rule_matches_in_invalid_utf8(spark):
    docs_df = spark.sql("SELECT string(x'ff' || binary(' pin 1234 pin 12')) AS text")
    (secrets,) = (
        find_secrets(docs_df, [SecretRule("pin", ["pin "], r"pin \d{4}")])
        .select("secrets")
        .first()
    )
    assert secrets == [("pin", 2, 10)]
