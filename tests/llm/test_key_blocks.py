"""Tests for detecting OpenPGP and PEM private key blocks. All keys are fake and grant no access."""

import base64
import json
import time

import pytest

from pricepanel.llm.secret_rules import RULES, passes_armour_crc24
from pricepanel.llm.secret_scan import SecretScanner, redact_secrets
from tests.support import create_df, collect_rows

PGP = "PGP PRIVATE KEY BLOCK"
FILLER = bytes(range(100, 250)) * 2
DER_SEQUENCE = b"\x30\x82" + len(FILLER).to_bytes(2) + FILLER

# The published CRC-24 test vector.
CHECKED = b"123456789"
CHECKSUM = base64.b64encode(bytes.fromhex("21CF02")).decode()


def block(label, payload, headers="", checksum=None):
    body = base64.encodebytes(payload).decode() + (f"={checksum}\n" if checksum else "")
    return f"-----BEGIN {label}-----\n{headers}{body}-----END {label}-----"


def find_key_blocks(text):
    return [
        span
        for span in SecretScanner(RULES).scan(text)
        if span[0] in ("pgp_key", "pem_key")
    ]


KEYS = [
    (
        "pgp_key",
        block(PGP, CHECKED, "Version: made-up 1.0\nComment: a-b\n\n", CHECKSUM),
    ),
    ("pgp_key", block(PGP, b"\xc5" + FILLER, "\n")),
    ("pem_key", block("PRIVATE KEY", DER_SEQUENCE)),
    ("pem_key", block("EC PRIVATE KEY", b"\x30\x40" + FILLER[:64])),
    ("pem_key", block("OPENSSH PRIVATE KEY", b"openssh-key-v1\0" + FILLER)),
    (
        "pem_key",
        block(
            "RSA PRIVATE KEY", FILLER[:64], "Proc-Type: 4,ENCRYPTED\nDEK-Info: X,0\n\n"
        ),
    ),
]


@pytest.mark.parametrize(("kind", "key"), KEYS)
def test_detects_full_key_regardless_of_line_break_style(kind, key):
    variants = [
        key,
        key.replace("\n", "\r\n"),
        key.replace("\n", "\n    "),
        json.dumps(key)[1:-1],
    ]
    for variant in variants:
        assert find_key_blocks(f"é: -{variant}- end") == [(kind, 4, 4 + len(variant))]


@pytest.mark.parametrize(
    "text",
    [
        block(PGP, b"123456780", "\n", CHECKSUM),
        block(PGP, FILLER, "\n"),
        block("PRIVATE KEY", DER_SEQUENCE[:-3]),
        block("PUBLIC KEY", DER_SEQUENCE),
        block("CERTIFICATE", DER_SEQUENCE),
        block("RSA PRIVATE KEY", DER_SEQUENCE).replace("END RSA", "END EC"),
        "-----BEGIN PRIVATE KEY-----\nyour key here\n-----END PRIVATE KEY-----",
        f"-----BEGIN {PGP}-----\n=====\n-----END {PGP}-----",
    ],
)
def test_ignores_malformed_keys_placeholders_and_public_blocks(text):
    assert find_key_blocks(text) == []


def test_checksum_detects_any_single_bit_flip():
    payload_int = int.from_bytes(CHECKED)
    for bit_mask in [0, *(1 << bit for bit in range(72))]:
        encoded = base64.b64encode((payload_int ^ bit_mask).to_bytes(9)).decode()
        assert passes_armour_crc24(f"{encoded}\n={CHECKSUM}\n") == (bit_mask == 0)


@pytest.mark.parametrize("filler", ["\nComment: ", " Comment: ", "\nAAAA\n", " " * 50])
def test_scans_unterminated_blocks_in_linear_time(filler):
    start = time.thread_time()
    assert find_key_blocks(f"-----BEGIN PRIVATE KEY-----{filler}" * 20_000) == []
    assert time.thread_time() - start < 5


@pytest.mark.together
def test_redacts_entire_key_block(spark):
    docs_df = create_df(
        spark, "text string", [(f"before {key} after",) for _, key in KEYS]
    )
    expected = sorted((f"before <{kind}> after",) for kind, _ in KEYS)
    assert sorted(collect_rows(redact_secrets(docs_df))) == expected
